SELECT instance, week, minor_days,
       CASE WHEN minor_days < 30 THEN 'CRITICAL' WHEN minor_days < 50 THEN 'WARNING' ELSE 'OK' END AS level,
       (minor_days < 0) IS TRUE AS expired,
       (level <> 'OK' AND extended_support_enabled = 'No') IS TRUE AS advise_upgrade,
       (level <> 'OK' AND auto_minor_version_upgrade = 'No') IS TRUE AS advise_manual_patching,
       CASE WHEN minor_days IS NULL THEN 'No support alert: the calendar has no end date for this minor version.'
            WHEN level = 'OK' THEN 'No support alert: this minor version has ' || minor_days || ' days left.'
            WHEN expired THEN 'Support for this minor version ended ' || -minor_days || ' day(s) ago.'
            ELSE 'Support for this minor version ends in ' || minor_days || ' day(s).' END
       || if(advise_upgrade, ' Extended Support is off, so schedule the upgrade now.', '')
       || if(advise_manual_patching, ' Automatic minor upgrades are off, so patch it by hand.', '') AS message
FROM support_lookup JOIN instance_profile USING (instance, week)
