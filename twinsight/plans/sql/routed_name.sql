SELECT path, replace(substr(path, strpos(path, '-') + 1), '/', '$') AS routed_name
FROM raw_files
