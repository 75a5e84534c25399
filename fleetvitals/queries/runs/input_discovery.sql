SELECT path, instance, week, layer, file_name, strlen(content) AS size_bytes, modified_at
FROM landed_files
