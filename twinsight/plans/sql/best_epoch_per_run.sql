WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
epochs AS (
    SELECT run, epoch, count(*) FILTER (prediction = label) / count(*) AS accuracy
    FROM valid
    WHERE split = 'test'
    GROUP BY run, epoch
)
SELECT run, preset, learning_rate, dropout_rate,
       first(epoch ORDER BY accuracy DESC, epoch) AS best_epoch,
       max(accuracy) AS best_accuracy,
       max(epoch) AS last_epoch,
       arg_max(accuracy, epoch) AS last_accuracy,
       if(count(epoch) > 0, rank() OVER (ORDER BY max(accuracy) DESC NULLS LAST), NULL)::INT
           AS run_rank
FROM training_runs
LEFT JOIN epochs USING (run)
GROUP BY run, preset, learning_rate, dropout_rate
