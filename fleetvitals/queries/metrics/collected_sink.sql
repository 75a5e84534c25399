SELECT unnest(['parquet', 'csv']) AS format, *
FROM (
    SELECT instance, week, count(*) AS row_count, count(value) AS valued,
           count(*) FILTER (coalesce(resource_id, '') = '') AS unlabelled, count(DISTINCT metric) AS metrics,
           min(ts) AS first_ts, max(ts) AS last_ts, sum(value) AS value_sum
    FROM samples
    GROUP BY ALL
)
