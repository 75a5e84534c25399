WITH loads AS (
    SELECT instance, ts, avg(value) AS value
    FROM samples
    WHERE metric = 'DBLoadRelativeToNumVCPUs' AND value IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, value < 1 OR epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY instance ORDER BY ts) > 3600e6 AS breaks
    FROM loads
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY instance ORDER BY ts) AS episode FROM marked
)
SELECT instance, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, avg(value) AS avg_load,
       max(value) AS peak_load
FROM numbered
WHERE value >= 1
GROUP BY instance, episode
