SELECT instance, week, deployment_type, a
FROM deployment_classify
JOIN (SELECT instance, week, map(list(field), list(value)) AS a FROM inventory_attributes GROUP BY ALL)
USING (instance, week)
