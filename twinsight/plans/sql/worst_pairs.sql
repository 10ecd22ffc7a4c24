WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
latest AS (
    FROM valid WHERE split = 'test' QUALIFY epoch = max(epoch) OVER (PARTITION BY run)
)
SELECT run,
       (row_number() OVER (PARTITION BY run ORDER BY abs(score_1 - score_0) DESC, score_id))::INT
           AS error_rank,
       score_id, left_id, right_id, label, abs(score_1 - score_0) AS confidence
FROM latest
WHERE prediction != label
QUALIFY error_rank <= 20
