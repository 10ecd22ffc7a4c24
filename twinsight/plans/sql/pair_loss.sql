WITH valid AS (
    SELECT DISTINCT *, (score_1 > score_0)::INT AS prediction
    FROM pair_scores
    WHERE label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
),
losses AS (
    SELECT *,
           ln(exp(score_0) + exp(score_1)) - if(label = 1, score_1, score_0) AS softmax,
           -ln(greatest(if(label = 1, score_1, score_0), 1e-7)
               / (greatest(score_0, 1e-7) + greatest(score_1, 1e-7))) AS sparse
    FROM valid
)
SELECT run, epoch, split, count(*) AS n_pairs,
       avg(softmax) AS softmax_loss, avg(sparse) AS sparse_loss
FROM losses
GROUP BY run, epoch, split
