WITH facts AS (
    SELECT image_id, split, class_key,
           height = 32 AND width = 32 AND channels = 4 AND octet_length(pixels) = 4096 AS fits
    FROM images
)
SELECT pair_id, p.split,
       CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
            WHEN a.image_id IS NULL OR b.image_id IS NULL THEN 'missing_image'
            WHEN NOT coalesce(a.fits AND b.fits, false) THEN 'bad_shape'
            WHEN left_id = right_id THEN 'same_image'
            WHEN NOT coalesce(
                p.split IN ('train', 'test') AND p.split = a.split AND p.split = b.split, false
            ) THEN 'wrong_split'
            WHEN a.class_key IS NULL OR b.class_key IS NULL THEN 'no_class'
            WHEN label != (a.class_key = b.class_key)::INT THEN 'wrong_label'
            ELSE 'ok' END AS verdict
FROM image_pairs p
LEFT JOIN facts a ON a.image_id = left_id
LEFT JOIN facts b ON b.image_id = right_id
