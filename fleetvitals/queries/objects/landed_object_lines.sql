SELECT instance, week, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM landed_files WHERE layer = 'B')
