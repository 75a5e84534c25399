SELECT instance, week, metric, direction,
       row_number() OVER (
           PARTITION BY instance, week, metric, direction ORDER BY if(direction = 'max', -value, value), ts
       )::INT AS rank,
       ts, value
FROM (SELECT *, unnest(['max', 'min']) AS direction FROM metric_points)
QUALIFY rank <= 5
