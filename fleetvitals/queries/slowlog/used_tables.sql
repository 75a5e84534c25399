WITH split AS (
    SELECT execution_id, regexp_extract_all(
        regexp_replace(statement, '''[^'']*''|"[^"]*"|/\*.*?\*/', ' ', 'gs'),
        '(?s)(?:[\pL0-9_$]+|`[^`]+`)(?:\.(?:[\pL0-9_$]+|`[^`]+`))*|[\t-\r\x85\pZ]+|.'
    ) AS tokens
    FROM executions
), placed AS (
    SELECT execution_id, tokens, unnest(range(3, len(tokens) + 1)) AS place FROM split
)
SELECT DISTINCT execution_id, trim(regexp_extract(tokens[place], '([\pL0-9_$]+|`[^`]+`)$'), '`') AS table_name
FROM placed
WHERE table_name <> '' AND trimmed{tokens[place - 1]} = '' AND (
    regexp_matches(tokens[place - 2], '(?i)(^|\.)(from|join|into)$')
    OR lower(tokens[place - 2]) = 'update' AND NOT regexp_matches(array_to_string(tokens[:place - 3], ''), '[\pL0-9_$]')
)
