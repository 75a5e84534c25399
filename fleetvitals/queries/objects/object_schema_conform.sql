SELECT instance, week, dataset, line_no, n::INT AS column_no,
       coalesce(names[n], 'extra_' || (n - len(names))) AS column_name, cells[n] AS value
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(cells)))) AS n
    FROM object_records JOIN object_columns USING (dataset)
)
