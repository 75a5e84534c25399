SELECT instance, week, metric, ts, avg(value) AS value
FROM samples
WHERE value IS NOT NULL
GROUP BY ALL
