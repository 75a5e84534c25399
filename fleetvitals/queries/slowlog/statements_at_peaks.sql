WITH totals AS (
    SELECT instance, week, rank AS peak_rank, peak.ts AS peak_ts, value AS cpu_pct, statement, count(*) AS calls,
           sum(query_time_s) AS total_query_time_s
    FROM metric_peaks AS peak JOIN executions AS execution USING (instance, week)
    WHERE metric = 'CPUUtilization' AND direction = 'max' AND filled{statement} IS NOT NULL
      AND abs(epoch_us(peak.ts) - epoch_us(execution.ts)) <= 300e6
    GROUP BY ALL
)
SELECT instance, week, peak_rank,
       row_number() OVER (
           PARTITION BY instance, week, peak_rank ORDER BY total_query_time_s DESC NULLS LAST, statement
       )::INT AS statement_rank,
       peak_ts, cpu_pct, statement, calls, total_query_time_s
FROM totals
QUALIFY statement_rank <= 3
