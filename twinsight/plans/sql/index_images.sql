SELECT 'images' AS table_name, count(*) AS n_rows,
       coalesce(sum(octet_length(pixels)), 0)::BIGINT AS n_bytes,
       min(image_id) AS first_id, max(image_id) AS last_id
FROM images
UNION ALL
SELECT 'image_vectors', count(*), coalesce(sum(4 * len(embedding)), 0)::BIGINT,
       min(image_id), max(image_id)
FROM image_vectors
