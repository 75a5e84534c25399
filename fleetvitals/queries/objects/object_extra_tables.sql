WITH unknown AS (
    SELECT *, max(len(cells)) OVER (PARTITION BY instance, week, dataset) AS width
    FROM object_records ANTI JOIN object_columns USING (dataset)
)
SELECT instance, week, dataset, line_no, 'col' || n AS column_name, cells[n] AS value
FROM (SELECT *, unnest(generate_series(1, width)) AS n FROM unknown)
