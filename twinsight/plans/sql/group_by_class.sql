SELECT split, class_key, count(*) AS n_images, list(image_id ORDER BY image_id) AS image_ids
FROM images
WHERE split IS NOT NULL AND class_key IS NOT NULL
GROUP BY split, class_key
