WITH files AS (
    SELECT instance, week, file_name, strlen(content) AS size,
           if(file_name = 'top_indexes_tables.tsv', 'top_indexes_by_tables', file_name[:-5]) AS dataset,
           [len(string_split(line, chr(9))) FOR line IN regexp_split_to_array(content, '\r\n|\r|\n')
            IF filled{line} IS NOT NULL] AS widths
    FROM landed_files
    WHERE layer = 'B'
    QUALIFY row_number() OVER (PARTITION BY instance, week, dataset ORDER BY file_name = 'top_indexes_tables.tsv') = 1
), expected AS (
    SELECT DISTINCT instance, week, unnest((SELECT list(dataset) FROM object_columns)) AS dataset FROM files
)
SELECT instance, week, dataset, file_name AS source_file,
       CASE WHEN names IS NULL THEN 'extra' WHEN size > 0 THEN 'ok' ELSE 'placeholder' END AS status,
       coalesce(len(widths), 0) AS row_count, greatest(len(names), list_max(widths))::INT AS column_count,
       coalesce(size, 0) AS source_bytes
FROM expected FULL JOIN files USING (instance, week, dataset) LEFT JOIN object_columns USING (dataset)
WHERE names IS NOT NULL OR len(widths) > 0
