SELECT DISTINCT arrival_id, path,
       nullif(regexp_extract(split_part(path, '/', -1), '[0-9]+'), '') AS class_key
FROM file_arrivals
