WITH records AS (
    SELECT DISTINCT *,
           label IN (0, 1) AND score_0 BETWEEN 0 AND 1 AND score_1 BETWEEN 0 AND 1 AS is_valid
    FROM pair_scores
)
SELECT run, split, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_records,
       count(*) FILTER (is_valid IS NOT TRUE) AS n_invalid,
       avg(((score_1 > score_0)::INT = label)::INT) FILTER (is_valid) AS accuracy,
       max(step) AS last_step
FROM records
GROUP BY ALL
