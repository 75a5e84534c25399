WITH identity_rows AS (
    SELECT instance, week, unnest([1, 2, 3]) AS row_no,
           unnest(['Topologia', 'Identidade', 'Engine & suporte']) AS section,
           unnest(['Deployment type', 'DB identifier', 'Engine']) AS field,
           unnest([deployment_type, a['DB name'], a['Engine']]) AS value
    FROM attribute_maps
), sheets AS (
    SELECT instance, week, row_no, section, field, attributes.value, false AS appended
    FROM (SELECT instance, week, row_no, campo AS field FROM cleaned_rows)
    JOIN inventory_collapse USING (instance, week, field)
    JOIN inventory_attributes AS attributes USING (instance, week, field)
    UNION ALL
    SELECT *, true FROM identity_rows ANTI JOIN inventory_collapse USING (instance, week, field) WHERE value IS NOT NULL
)
SELECT instance, week, row_number() OVER (PARTITION BY instance, week ORDER BY appended, row_no)::INT AS list_no,
       section, field, value, appended
FROM sheets
