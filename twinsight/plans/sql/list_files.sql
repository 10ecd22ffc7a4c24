SELECT path, split_part(path, '/', 1) AS folder, split_part(path, '/', 2) AS file_name, length
FROM raw_files
WHERE len(string_split(path, '/')) = 2
