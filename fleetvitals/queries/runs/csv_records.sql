-- The records of the sheets and slow-log exports, from row_no 0, the header. A delimiter or line break counts where
-- an even number of quotes precedes it.
WITH files AS (
    SELECT path, regexp_replace(content, '^' || chr(65279), '') AS text,
           CASE WHEN layer = '0' OR contains(regexp_extract(text, '[^\r\n]+'), ',') THEN ','
                ELSE chr(9) END AS delimiter
    FROM landed_files
    WHERE layer IN ('0', 'C') AND len(string_split(content, '"')) % 2 = 1
), tokens AS (
    SELECT path, delimiter, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS token_no
    FROM (SELECT *, regexp_extract_all(text, '[",\t\r\n]|[^",\t\r\n]+') AS pieces FROM files)
), marked AS (
    SELECT *, count(*) FILTER (token = '"') OVER (PARTITION BY path ORDER BY token_no) % 2 = 0 AS outside,
           outside AND token IN (chr(10), chr(13)) AS ends_record, outside AND token = delimiter AS ends_cell
    FROM tokens
), placed AS (
    SELECT *, count(*) FILTER (ends_record) OVER so_far AS record_no, count(*) FILTER (ends_cell) OVER so_far AS cell_no
    FROM marked
    WINDOW so_far AS (PARTITION BY path ORDER BY token_no)
), cells AS (
    SELECT path, record_no, cell_no, string_agg(if(ends_cell, '', token), '' ORDER BY token_no) AS raw
    FROM (SELECT * REPLACE (unnest(if(ends_cell, [cell_no - 1, cell_no], [cell_no])) AS cell_no) FROM placed)
    WHERE NOT ends_record
    GROUP BY ALL
), records AS (
    SELECT path, record_no, list(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw) ORDER BY cell_no) AS cells
    FROM cells
    GROUP BY ALL
)
SELECT instance, week, layer, file_name, row_number() OVER in_file - 1 AS row_no, cells,
       first_value(cells) OVER in_file AS header
FROM records JOIN landed_files USING (path)
WINDOW in_file AS (PARTITION BY path ORDER BY record_no)
