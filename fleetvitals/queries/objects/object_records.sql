-- Each line that holds more than white space, with its trimmed cells and the same cells as numbers.
WITH named AS (
    SELECT *, CASE WHEN file_name <> 'top_indexes_tables.tsv' THEN file_name[:-5]
                   WHEN NOT bool_or(file_name = 'top_indexes_by_tables.tsv') OVER (PARTITION BY instance, week)
                   THEN 'top_indexes_by_tables' END AS dataset
    FROM object_lines
    WHERE ends_with(file_name, '.tsv')
)
SELECT instance, week, dataset, line_no, [filled{cell} FOR cell IN string_split(line, chr(9))] AS cells,
       [localized{cell} FOR cell IN string_split(line, chr(9))] AS numbers
FROM named
WHERE dataset IS NOT NULL AND filled{line} IS NOT NULL
