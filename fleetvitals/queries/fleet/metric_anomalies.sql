WITH hourly AS (
    SELECT *, hour(ts) AS hour_of_day
    FROM metric_points JOIN (SELECT instance, max(week) AS newest FROM metric_samples GROUP BY ALL) USING (instance)
    WHERE metric IN ('CPUUtilization', 'DBLoadRelativeToNumVCPUs', 'DatabaseConnections', 'ReadLatency', 'WriteLatency')
), models AS (
    SELECT instance, metric, hour_of_day, median(value) AS baseline, mad(value) AS spread, count(*) AS training_points
    FROM hourly
    WHERE week < newest
    GROUP BY ALL
    HAVING training_points >= 7 AND spread > 0
)
SELECT instance, week, metric, ts, value, baseline, spread, training_points, (value - baseline) / spread AS score
FROM hourly JOIN models USING (instance, metric, hour_of_day)
WHERE week = newest AND abs(score) > 5.189
