WITH identified AS (
    SELECT *, coalesce(
        nullif(regexp_extract(file_name, '(?s)^(.+)-\d{4}(_\d\d){5}-\d{4}(_\d\d){5}-UTC[+-]\d+\.csv$', 1), ''),
        split_part(file_name[:-5], '-', 1)
    ) AS metric_id, lower(regexp_replace(metric_id, '[^A-Za-z0-9]', '', 'g')) AS letters
    FROM landed_files
    WHERE layer = 'A'
), matched AS (
    SELECT *, if(letters LIKE 'freestoragespace%', 'FreeStorageSpace_Minimum', [
        name FOR name IN [
            'CPUUtilization', 'DBLoadRelativeToNumVCPUs', 'DatabaseConnections', 'FreeableMemory', 'ReadLatency',
            'WriteLatency', 'ReadIOPS', 'WriteIOPS', 'ServerlessDatabaseCapacity', 'ACUUtilization'
        ] IF starts_with(letters, lower(name))
    ][1]) AS known
    FROM identified
)
SELECT instance, week, file_name AS source_file, metric_id, coalesce(known, trimmed{metric_id}) AS metric,
       CASE WHEN known IN ('ServerlessDatabaseCapacity', 'ACUUtilization')
            THEN contains(hint, 'aurora') AND contains(hint, 'serverless')
            ELSE known IS NOT NULL END AS included,
       regexp_split_to_array(content, '\r\n|\r|\n') AS lines, tz_offset_hours, modified_at
FROM matched
