WITH preambles AS (
    SELECT instance, week, source_file,
           [line FOR line IN lines[:40] IF starts_with(line, 'Full label,')][-1][12:] AS full_label,
           [line FOR line IN lines[:40] IF starts_with(line, 'Label,')][-1][7:] AS short_label
    FROM named_exports
), tokenized AS (
    SELECT *, string_split(collapsed{full_label}, ' ') AS words, if(len(words) >= 4, words, []) AS tokens
    FROM preambles
), located AS (
    SELECT *, regexp_matches(tokens[-1], '^[+-]?\d+$') AS timed,
           list_position([regexp_matches(t, '^DB(Instance|Cluster)Identifier:') FOR t IN tokens], true) AS id_no
    FROM tokenized
)
SELECT instance, week, source_file,
       coalesce(nullif(regexp_extract(tokens[id_no], ':(.*)', 1), ''), filled{short_label}) AS resource_id,
       nullif(array_to_string(tokens[id_no + 1:if(timed, -3, -1)], ' '), '') AS metric_label,
       if(timed, tokens[-2], NULL) AS stat, if(timed, try_cast(tokens[-1] AS INT), NULL) AS period_sec
FROM located
