SELECT * REPLACE (utc{ts} AS ts, utc{received_at} AS received_at, finite{value} AS value)
FROM metric_samples
