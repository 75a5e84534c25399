WITH entries AS (
    SELECT 'mysql' AS family, 'minor' AS level, row_no, engine_version AS version, NULL AS compatible,
           [end_of_standard_support_date] AS texts
    FROM support_calendars WHERE file_name = 'support_calendar_minor_mysql_rds.csv'
    UNION ALL
    SELECT 'mysql', 'major', row_no, mysql_major_version, NULL,
           [rds_end_of_standard_support_date, rds_extended_support_year1_pricing_start,
            rds_extended_support_year3_pricing_start, rds_end_of_extended_support_date]
    FROM support_calendars WHERE file_name = 'support_calendar_major_mysql_rds.csv'
    UNION ALL
    SELECT 'aurora', 'minor', row_no, aurora_mysql_version, compatible_mysql, [end_of_standard_support_date]
    FROM support_calendars WHERE file_name = 'support_calendar_minor_aurora_mysql_rds.csv'
    UNION ALL
    SELECT 'aurora', 'major', row_no, aurora_major_version, NULL,
           [aurora_end_of_standard_support_date, extended_support_year1_pricing_start_date,
            extended_support_year3_pricing_start_date, end_of_extended_support_date]
    FROM support_calendars WHERE file_name = 'support_calendar_major_aurora_mysql_rds.csv'
), parsed AS (
    SELECT *, filled{version} AS version_key,
           [CASE WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d') THEN try_strptime(t[:10], '%Y-%m-%d')
                 WHEN regexp_matches(t, '^\d{8}$') THEN try_strptime(t, '%Y%m%d')
                 WHEN regexp_matches(t, '^\d\d?(-[A-Za-z]{3,9}-| [A-Za-z]{3,9} )\d{4}$')
                 THEN try_strptime(regexp_replace(t, '[- ](...)[A-Za-z]*[- ]', ' \1 '), '%d %b %Y') END::DATE
            FOR t IN [collapsed{replace(text, ',', ' ')} FOR text IN texts]] AS dates
    FROM entries
)
SELECT family, level, version_key, filled{compatible} AS compatible_mysql,
       dates[1] AS standard_end, dates[2] AS year1_start, dates[3] AS year3_start, dates[4] AS extended_end
FROM parsed
WHERE version_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY family, level, version_key ORDER BY row_no) = 1
