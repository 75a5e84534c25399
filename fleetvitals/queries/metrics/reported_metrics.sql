SELECT instance, week, list(DISTINCT metric) AS reported, list_has_all(reported, ['ReadIOPS', 'WriteIOPS']) AS has_total
FROM metric_samples
GROUP BY instance, week
