SELECT instance, metric, time_bucket(INTERVAL 6 HOUR, ts) AS window_start, count(*) AS datapoints,
       count(value) AS valued, count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late_rows,
       min(value) AS min_value, avg(value) AS avg_value, max(value) AS max_value
FROM samples
GROUP BY ALL
