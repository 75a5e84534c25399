SELECT instance, week, hint, fields
FROM accepted_runs
SEMI JOIN inventory_rows USING (instance, week)
LEFT JOIN (SELECT instance, week, map(list(field), list(value)) AS fields FROM inventory_collapse GROUP BY ALL)
USING (instance, week)
