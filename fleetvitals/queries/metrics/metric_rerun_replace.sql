WITH merged AS (
    SELECT instance, week, metric, ts, value,
           if((instance, week) IN (SELECT (instance, week) FROM samples), 'replaced', 'new') AS origin
    FROM metric_ingest
    UNION ALL
    SELECT instance, week, metric, ts, value, 'kept' FROM samples ANTI JOIN metric_ingest USING (instance, week)
)
SELECT instance, week, metric, origin, count(*) AS datapoints, count(value) AS valued, max(value) AS max_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM merged
GROUP BY ALL
