SELECT later.instance, later.week, later.metric,
       later.avg_value, earlier.avg_value AS previous_avg, later.avg_value / nullif(previous_avg, 0) AS avg_ratio,
       later.p95_value, earlier.p95_value AS previous_p95, later.p95_value / nullif(previous_p95, 0) AS p95_ratio
FROM metric_kpis AS later
LEFT JOIN metric_kpis AS earlier
       ON earlier.instance = later.instance AND earlier.metric = later.metric AND earlier.week = later.week - 7
