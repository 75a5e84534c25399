WITH fields AS (
    SELECT instance, week, campo AS field, coalesce(first(secao ORDER BY row_no), 'Outros') AS section,
           last(primary_value ORDER BY row_no) AS written
    FROM cleaned_rows
    WHERE campo IS NOT NULL
    GROUP BY ALL
)
SELECT instance, week, field, section,
       CASE WHEN field NOT IN (
                'RDS Extended Support (Enabled/Disabled)', 'Auto minor version upgrade (Yes/No)', 'Secondary AZ',
                'Publicly accessible (Yes/No)', 'Deletion protection (Enabled/Disabled)',
                'Enhanced Monitoring (Enabled/Disabled)', 'Monitoring type (Database Insights)',
                'Performance Insights enabled (Yes/No)', 'Storage autoscaling (Enabled/Disabled)') THEN written
            WHEN lower(written) IN ('sim', 'yes', 'y', 'true', '1', 'enabled', 'on', 'ativo', 'habilitado') THEN 'Yes'
            WHEN lower(written) IN ('nao', 'não', 'no', 'n', 'false', '0', 'disabled', 'off', 'inativo', 'desabilitado')
            THEN 'No'
            ELSE written END AS value
FROM fields
