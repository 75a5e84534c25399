WITH sheets AS (
    SELECT instance, week,
           [[trim(cell, '"') FOR cell IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,])*)', 1)]
            FOR record IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^\r\n])+')] AS records
    FROM input_files JOIN accepted_runs ON path = instance || '/layerA/collected/' || week || '/cloudwatch_wide.csv'
), records AS (
    SELECT instance, week, records[1] AS header, unnest(records[2:]) AS cells,
           generate_subscripts(records[2:], 1) AS row_no
    FROM sheets
), parsed AS (
    SELECT *, [number{trimmed{cell}} FOR cell IN cells] AS v,
           trimmed{cells[coalesce(list_position(header, 'ts'), list_position(header, 'timestamp'))]} AS time
    FROM records
)
SELECT instance, week, row_no,
       try_strptime(replace(time[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') - to_minutes(
           CASE time[20:20] WHEN '' THEN -180 WHEN 'Z' THEN 0
                ELSE try_cast(time[20:22] AS INT) * 60 + try_cast(time[20] || time[24:25] AS INT) END
       ) AS ts,
       v[coalesce(list_position(header, 'CPUUtilization'), list_position(header, 'CPUUtilization_(Average)'),
                  list_position(header, 'CPUUtilization_(_Average_)'))] AS cpu_utilization,
       v[list_position(header, 'DBLoadRelativeToNumVCPUs')] AS db_load_relative_to_num_vcpus,
       v[list_position(header, 'DatabaseConnections')] AS database_connections,
       v[list_position(header, 'FreeableMemory')] AS freeable_memory,
       v[coalesce(list_position(header, 'FreeStorageSpace_Minimum'),
                  list_position(header, 'FreeStorageSpace_(Minimum)'),
                  list_position(header, 'FreeStorageSpace_(_Minimum_)'), list_position(header, 'FreeStorageSpace'))]
           AS free_storage_space_minimum,
       v[list_position(header, 'ReadLatency')] AS read_latency,
       v[list_position(header, 'WriteLatency')] AS write_latency,
       v[list_position(header, 'ReadIOPS')] AS read_iops,
       v[list_position(header, 'WriteIOPS')] AS write_iops,
       v[list_position(header, 'ServerlessDatabaseCapacity')] AS serverless_database_capacity,
       v[list_position(header, 'ACUUtilization')] AS acu_utilization,
       CASE WHEN list_contains(header, 'TotalIOPS') THEN v[list_position(header, 'TotalIOPS')]
            WHEN list_has_all(header, ['ReadIOPS', 'WriteIOPS']) THEN coalesce(read_iops, 0) + coalesce(write_iops, 0)
       END AS total_iops
FROM parsed
WHERE regexp_matches(time, '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?$') AND ts IS NOT NULL
