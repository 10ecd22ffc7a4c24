WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY split, class_key ORDER BY image_id) - 1 AS member_no
    FROM images
    WHERE split IS NOT NULL AND class_key IS NOT NULL
)
SELECT split, class_key, member_no // 100000 AS page_no,
       list(image_id ORDER BY image_id) AS image_ids
FROM numbered
GROUP BY ALL
