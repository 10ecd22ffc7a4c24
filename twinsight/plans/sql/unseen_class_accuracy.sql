WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
novelty AS (
    SELECT image_id,
           (count(*) FILTER (split = 'train') OVER (PARTITION BY class_key) = 0)::INT AS unseen
    FROM images
    WHERE class_key IS NOT NULL
)
SELECT run, epoch, a.unseen + b.unseen AS unseen_sides, count(*) AS n_pairs,
       count(*) FILTER (label = 1) AS positives,
       avg((prediction = label)::INT) AS accuracy
FROM valid
JOIN novelty a ON a.image_id = left_id
JOIN novelty b ON b.image_id = right_id
WHERE split = 'test'
GROUP BY ALL
