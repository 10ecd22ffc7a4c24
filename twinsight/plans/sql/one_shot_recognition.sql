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
offers AS (
    SELECT t.*,
           list_transform(range(1, 65), lambda i: abs(a.vector[i] - b.vector[i])) AS difference,
           1 / (1 + exp(-list_dot_product(difference, w[65:128]) - bias[2])) AS score_1,
           a.class_key = b.class_key AS correct
    FROM (SELECT DISTINCT * FROM oneshot_trials) t
    JOIN usable a ON a.image_id = probe_id
    JOIN usable b ON b.image_id = candidate_id, head
)
SELECT trial_id, probe_id,
       count(*) OVER (PARTITION BY trial_id, probe_id) AS n_candidates,
       candidate_id AS chosen_id, score_1, correct
FROM offers
QUALIFY row_number() OVER (PARTITION BY trial_id, probe_id ORDER BY score_1 DESC, candidate_id) = 1
