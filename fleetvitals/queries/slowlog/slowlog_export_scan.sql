WITH named AS (
    SELECT *, [trimmed{name} FOR name IN header] AS names, generate_subscripts(header, 1) AS n
    FROM csv_records
    WHERE layer = 'C' AND row_no > 0
)
SELECT instance, week, file_name AS source_file, row_no, names[n] AS column_name, filled{cells[n]} AS value
FROM named
WHERE column_name <> '' AND column_name NOT LIKE '@%' AND list_position(names, column_name) = n
