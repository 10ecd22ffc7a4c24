SELECT coalesce(f.path, a.path) AS path,
       CASE WHEN count(a.path) = 0 THEN 'never_announced'
            WHEN count(f.path) = 0 THEN 'no_file'
            ELSE 'matched' END AS status,
       count(DISTINCT arrival_id) AS n_arrivals,
       min(announced_at) AS first_announced,
       max(announced_at) AS last_announced
FROM raw_files f
FULL JOIN (FROM file_arrivals WHERE path IS NOT NULL) a ON a.path = f.path
GROUP BY 1
