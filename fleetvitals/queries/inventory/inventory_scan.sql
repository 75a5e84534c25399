SELECT instance, week, row_no,
       nullif(cells[len(header) + 1 - list_position(list_reverse(header), 'secao')], '') AS secao,
       nullif(cells[len(header) + 1 - list_position(list_reverse(header), 'campo')], '') AS campo,
       nullif(cells[len(header) + 1 - list_position(list_reverse(header), 'primary')], '') AS primary_value
FROM csv_records
WHERE layer = '0' AND row_no > 0 AND list_has_all(header, ['secao', 'campo', 'primary'])
