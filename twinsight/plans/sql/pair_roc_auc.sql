WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
    FROM valid
    WINDOW by_margin AS (PARTITION BY run, epoch, split ORDER BY score_1 - score_0)
)
SELECT run, epoch, split,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY run, epoch, split
