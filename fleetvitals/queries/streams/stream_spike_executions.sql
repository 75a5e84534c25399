SELECT execution_id, instance, execution.ts, db_user, spike.ts AS spike_ts, value AS peak_cpu
FROM executions AS execution JOIN samples AS spike USING (instance)
WHERE metric = 'CPUUtilization' AND value >= 90 AND abs(epoch_us(spike.ts) - epoch_us(execution.ts)) <= 300e6
QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY value DESC, spike.ts) = 1
