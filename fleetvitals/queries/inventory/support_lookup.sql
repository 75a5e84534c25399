SELECT instance, week, engine_family, minor_key, major_key, minor.compatible_mysql,
       minor.standard_end AS minor_end, (minor.standard_end - week)::INT AS minor_days,
       major.standard_end AS major_end, (major.standard_end - week)::INT AS major_days,
       major.year1_start, (major.year1_start - week)::INT AS year1_days,
       major.year3_start, (major.year3_start - week)::INT AS year3_days,
       major.extended_end, (major.extended_end - week)::INT AS extended_days
FROM (SELECT *, if(engine_family = 'Aurora MySQL', 'aurora', 'mysql') AS family FROM deployment_classify) AS run
LEFT JOIN support_calendar_load AS minor
       ON minor.family = run.family AND minor.level = 'minor' AND minor.version_key = minor_key
LEFT JOIN support_calendar_load AS major
       ON major.family = run.family AND major.level = 'major' AND major.version_key = major_key
