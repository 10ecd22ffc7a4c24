SELECT nullif(regexp_extract(split_part(path, '/', -1), '[0-9]+'), '') AS class_key,
       count(*) AS n_deliveries,
       count(DISTINCT arrival_id) AS n_arrivals,
       count(DISTINCT path) AS n_paths,
       max(announced_at) AS last_announced
FROM file_arrivals
GROUP BY 1
