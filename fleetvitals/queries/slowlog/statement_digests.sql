WITH rewritten AS (
    SELECT *, regexp_replace(statement, $$'([^']|'')*'$$, '?', 'g') AS without_strings,
           regexp_replace(without_strings, '(^|\W)\d+(\.\d+)?', '\1?', 'g') AS without_numbers,
           regexp_replace(collapsed{without_numbers}, '\?( *, *\?)+', '?', 'g') AS without_lists
    FROM executions
    WHERE filled{statement} IS NOT NULL
)
SELECT instance, week, translate(without_lists, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS digest,
       count(*) AS calls, count(query_time_s) AS timed_calls, count(DISTINCT statement) AS variants,
       sum(query_time_s) AS total_query_time_s, max(query_time_s) AS worst_query_time_s,
       sum(rows_examined)::BIGINT AS total_rows_examined
FROM rewritten
GROUP BY ALL
