WITH export_lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM named_exports
    WHERE included
)
SELECT instance, week, source_file, line_no,
       try_strptime(replace(line[:19], '/', '-'), '%Y-%m-%d %H:%M:%S') - to_hours(tz_offset_hours) AS ts,
       resource_id, metric, metric_label, stat, period_sec, number{trim(trimmed{line[21:]}, '"')} AS value
FROM export_lines JOIN metric_labels USING (instance, week, source_file)
WHERE regexp_matches(line, '^\d{4}[-/]\d\d[-/]\d\d \d\d:\d\d:\d\d,') AND ts IS NOT NULL
