WITH usable AS (
    SELECT image_id, split, class_key, embedding::DOUBLE[] AS vector
    FROM image_vectors
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)
SELECT pair_id,
       list_transform(range(1, 65), lambda i: abs(a.vector[i] - b.vector[i])) AS abs_diff,
       list_sum(abs_diff) AS l1
FROM image_pairs
JOIN usable a ON a.image_id = left_id
JOIN usable b ON b.image_id = right_id
