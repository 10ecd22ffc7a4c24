WITH fitting AS (
    SELECT image_id, md5(pixels) AS digest
    FROM images
    WHERE height = 32 AND width = 32 AND channels = 4 AND octet_length(pixels) = 4096
)
SELECT pair_id, split, left_id, right_id, label, a.digest AS left_md5, b.digest AS right_md5
FROM image_pairs
JOIN fitting a ON a.image_id = left_id
JOIN fitting b ON b.image_id = right_id
WHERE split IN ('train', 'test') AND label IN (0, 1)
