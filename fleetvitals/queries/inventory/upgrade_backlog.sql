WITH latest AS (
    SELECT engine_family AS family, coalesce(major_key, 'unknown') AS major, coalesce(minor_key, 'unknown') AS minor,
           warning_level, vcpu, minor_end
    FROM support_lookup JOIN lifecycle_alerts USING (instance, week) JOIN instance_profile USING (instance, week)
    QUALIFY week = max(week) OVER (PARTITION BY instance)
)
SELECT grain, if(grain = 'fleet', 'all', family) AS engine_family,
       if(grain IN ('minor', 'major'), major, 'all') AS major_key, if(grain = 'minor', minor, 'all') AS minor_key,
       count(*) AS instances,
       count(*) FILTER (warning_level = 'CRITICAL') AS critical_instances,
       count(*) FILTER (warning_level = 'WARNING') AS warning_instances,
       coalesce(sum(vcpu) FILTER (warning_level <> 'OK'), 0) AS vcpus_at_risk,
       min(minor_end) AS earliest_minor_end
FROM (SELECT *, unnest(['minor', 'major', 'family', 'fleet']) AS grain FROM latest)
GROUP BY ALL
