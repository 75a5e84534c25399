WITH times AS (
    SELECT instance, week, coalesce(resource_id, '') AS resource_id, metric, ts, min(period_sec) AS step
    FROM samples
    WHERE value IS NOT NULL AND period_sec > 0
    GROUP BY ALL
), neighbours AS (
    SELECT instance, week, resource_id, metric, lag(ts) OVER (series ORDER BY ts) AS gap_start, ts AS gap_end,
           min(step) OVER series AS period_sec
    FROM times
    WINDOW series AS (PARTITION BY instance, week, resource_id, metric)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start) - 1) // (period_sec::BIGINT * 1000000) AS missing_samples
FROM neighbours
WHERE gap_end > gap_start + to_seconds(period_sec)
