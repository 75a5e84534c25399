WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY instance ORDER BY ts) + INTERVAL 300 SECOND AS after_pause FROM executions
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY instance ORDER BY ts) AS burst FROM marked
)
SELECT instance, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS calls, sum(query_time_s) AS total_query_time_s,
       sum(lock_time_s) AS total_lock_time_s
FROM numbered
GROUP BY instance, burst
HAVING calls >= 5
