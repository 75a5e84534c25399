SELECT instance, week, row_no,
       nullif(collapsed{regexp_replace(COLUMNS('secao|campo|primary_value'), 'NÃ£o|NÃo|Não|NÃO', 'Nao', 'g')}, '')
FROM inventory_rows
