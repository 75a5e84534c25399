WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY instance, field ORDER BY week)
              - row_number() OVER (PARTITION BY instance, field, value ORDER BY week) AS island
    FROM inventory_collapse
), periods AS (
    SELECT instance, field, value, min(week) AS valid_from, max(week) AS last_seen, count(*) AS weeks_seen
    FROM islands
    GROUP BY instance, field, value, island
)
SELECT instance, field, (row_number() OVER in_time)::INT AS version, value, lag(value) OVER in_time AS previous_value,
       valid_from, last_seen, lead(valid_from) OVER in_time AS valid_to, weeks_seen
FROM periods
WINDOW in_time AS (PARTITION BY instance, field ORDER BY valid_from)
