WITH warnings AS (
    SELECT instance, rule_id, week FROM metric_findings WHERE severity = 'WARNING'
), starts AS (
    SELECT * FROM warnings WHERE (instance, rule_id, week - 7) NOT IN (SELECT (instance, rule_id, week) FROM warnings)
), ends AS (
    SELECT * FROM warnings WHERE (instance, rule_id, week + 7) NOT IN (SELECT (instance, rule_id, week) FROM warnings)
), streaks AS (
    SELECT instance, rule_id, starts.week AS first_week, min(ends.week) AS last_week
    FROM starts JOIN ends USING (instance, rule_id)
    WHERE ends.week >= starts.week AND (ends.week - starts.week) % 7 = 0
    GROUP BY ALL
), assessed AS (
    SELECT instance, list(week) AS seen FROM accepted_runs SEMI JOIN metric_samples USING (instance, week) GROUP BY ALL
)
SELECT streaks.*, (last_week - first_week) // 7 + 1 AS weeks,
       CASE WHEN last_week = list_max(seen) THEN 'open' WHEN list_contains(seen, last_week + 7) THEN 'resolved'
            ELSE 'unknown' END AS state
FROM streaks JOIN assessed USING (instance)
