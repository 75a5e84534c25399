WITH free AS (
    SELECT *, value / 2 ** 30 AS gib,
           (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY instance, week)) / 86400e6 AS elapsed
    FROM metric_points
    WHERE metric = 'FreeStorageSpace_Minimum'
)
SELECT instance, week, count(*) AS points, max(ts) AS last_ts, arg_max(gib, ts) AS last_free_gib,
       if(abs(regr_slope(gib, elapsed)) < 1e-9, 0, regr_slope(gib, elapsed)) AS slope_gib_per_day,
       if(slope_gib_per_day < 0, last_free_gib / -slope_gib_per_day, NULL) AS days_to_full
FROM free
GROUP BY instance, week
HAVING points >= 3
