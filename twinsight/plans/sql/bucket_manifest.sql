SELECT path,
       row_number() OVER (ORDER BY path) - 1 AS seq_no,
       (seq_no // (count(*) OVER () // 17 + 1))::INT AS bucket_no
FROM raw_files
