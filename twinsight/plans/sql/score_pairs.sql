WITH usable AS (
    SELECT image_id, split, class_key, embedding::DOUBLE[] AS vector
    FROM image_vectors
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
head AS (
    SELECT any_value(data) FILTER (name = 'head_w') AS w,
           any_value(data) FILTER (name = 'head_b') AS bias
    FROM model_weights
    WHERE run = 'vector-head'
),
scored AS (
    SELECT p.*,
           list_transform(range(1, 65), lambda i: abs(a.vector[i] - b.vector[i])) AS difference,
           1 / (1 + exp(-list_dot_product(difference, w[1:64]) - bias[1])) AS score_0,
           1 / (1 + exp(-list_dot_product(difference, w[65:128]) - bias[2])) AS score_1
    FROM image_pairs p
    JOIN usable a ON a.image_id = left_id
    JOIN usable b ON b.image_id = right_id, head
)
SELECT pair_id, label, score_0, score_1, (score_1 > score_0)::INT AS prediction
FROM scored
