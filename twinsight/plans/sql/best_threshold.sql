WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
last_epochs AS (
    SELECT run, max(epoch) AS epoch FROM valid WHERE split = 'train' GROUP BY run
),
records AS (
    SELECT *, score_1 - score_0 AS margin FROM valid JOIN last_epochs USING (run, epoch)
),
candidates AS (
    SELECT run, margin AS threshold FROM records WHERE split = 'train'
    UNION
    SELECT run, -2 FROM last_epochs
)
SELECT run, epoch, threshold,
       avg(((margin > threshold)::INT = label)::INT) FILTER (split = 'train') AS train_accuracy,
       avg(((margin > threshold)::INT = label)::INT) FILTER (split = 'test') AS test_accuracy,
       avg((prediction = label)::INT) FILTER (split = 'test') AS default_accuracy
FROM records
JOIN candidates USING (run)
GROUP BY run, epoch, threshold
QUALIFY row_number() OVER (PARTITION BY run ORDER BY train_accuracy DESC, threshold) = 1
