WITH checks AS (
    SELECT *,
           CASE WHEN minor_days <= 30 THEN 2 WHEN minor_days <= 90 THEN 1 END AS minor,
           CASE WHEN major_days <= 90 THEN 2 WHEN major_days <= 180 THEN 1 END AS major,
           CASE WHEN year1_days <= 30 AND extended_support_enabled = 'Yes' THEN 1 END AS pricing
    FROM support_lookup JOIN instance_profile USING (instance, week)
)
SELECT instance, week, ['OK', 'WARNING', 'CRITICAL'][1 + greatest(0, minor, major, pricing)] AS warning_level,
       nullif(concat_ws('; ',
           if(minor > 0, 'Minor support ends in ' || minor_days || 'd', NULL),
           if(major > 0, 'Major standard support ends in ' || major_days || 'd', NULL),
           if(pricing > 0, 'Extended Support year1 pricing starts in ' || year1_days || 'd', NULL)
       ), '') AS warning_reasons
FROM checks
