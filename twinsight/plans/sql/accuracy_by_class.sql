WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
latest AS (
    FROM valid QUALIFY epoch = max(epoch) OVER (PARTITION BY run)
),
classed AS (
    SELECT score_id, label, prediction, class_key FROM latest JOIN images ON image_id = left_id
    UNION
    SELECT score_id, label, prediction, class_key FROM latest JOIN images ON image_id = right_id
)
SELECT class_key, count(*) AS n_pairs,
       count(*) FILTER (label = 1 AND prediction = 0) AS missed,
       count(*) FILTER (label = 0 AND prediction = 1) AS false_matches,
       1 - (missed + false_matches) / n_pairs AS accuracy
FROM classed
WHERE class_key IS NOT NULL
GROUP BY class_key
