SELECT instance, week, metric, count(DISTINCT source_file) AS files, count(line_no) AS datapoints,
       count(value) AS valued,
       min(ts) AS first_ts, max(ts) AS last_ts, max(value) AS max_value, max(modified_at) AS last_file_at
FROM named_exports LEFT JOIN metric_ingest USING (instance, week, source_file, metric)
WHERE included
GROUP BY ALL
