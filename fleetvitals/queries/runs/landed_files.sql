SELECT path, instance, week, layer, file_name, utc{modified_at} AS modified_at, content, hint, tz_offset_hours
FROM (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM input_files)
JOIN (SELECT *, unnest(['0', 'A', 'B', 'C']) AS layer FROM accepted_runs)
  ON left(path, length(path) - length(file_name)) = instance || '/layer' || layer || '/inputs/' || week || '/'
WHERE CASE layer WHEN '0' THEN file_name = 'layer0_inventory.csv'
                 WHEN 'B' THEN ends_with(file_name, '.tsv')
                 ELSE ends_with(file_name, '.csv') END
