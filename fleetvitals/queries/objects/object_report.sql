WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY instance, week, dataset ORDER BY line_no)::INT AS list_no,
           cells[list_position(names, 'index_names')] AS index_names
    FROM object_records JOIN object_columns USING (dataset)
    WHERE dataset <> 'instance_facts'
)
SELECT instance, week, dataset, list_no, cells[1] AS db, cells[list_position(names, 'table_name')] AS table_name,
       cells[list_position(names, 'index_name')] AS index_name,
       numbers[CASE dataset WHEN 'top_tables' THEN 5 WHEN 'top_indexes' THEN 5 WHEN 'db_sizes' THEN 2
                            WHEN 'unused_indexes' THEN 4 WHEN 'table_fragmentation' THEN 6 ELSE 3 END] AS measure,
       if(length(index_names) > 220, left(index_names, 220) || ' …', index_names) AS index_preview
FROM listed
WHERE list_no <= if(dataset IN ('top_tables', 'top_indexes'), 10, 50)
