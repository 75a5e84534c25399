SELECT instance, week, column_name AS fact, column_no AS list_no, value
FROM object_schema_conform
WHERE dataset = 'instance_facts'
QUALIFY line_no = min(line_no) OVER (PARTITION BY instance, week)
