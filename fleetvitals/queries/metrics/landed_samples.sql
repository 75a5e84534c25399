SELECT instance, week, ts, resource_id, metric, stat, period_sec, value, modified_at AS received_at
FROM metric_ingest JOIN named_exports USING (instance, week, source_file, metric)
