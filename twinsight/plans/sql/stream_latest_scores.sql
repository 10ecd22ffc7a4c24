SELECT run, left_id, right_id, score_id, epoch, score_0, score_1,
       (score_1 > score_0)::INT AS prediction
FROM pair_scores
WHERE left_id IS NOT NULL AND right_id IS NOT NULL
      AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY run, left_id, right_id ORDER BY epoch DESC, logged_at DESC, score_id DESC
) = 1
