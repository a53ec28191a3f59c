SELECT table_name, c.row_id, column_name,
       if(column_name IN ('gl_date', 'action_date_utc', 'created', 'trans_date'), 'time', 'number')
           AS expected,
       cell AS raw_text
FROM raw_cells c
LEFT JOIN typed_postings p ON p.row_id = c.row_id
WHERE trimmed(cell) <> '' AND CASE
    WHEN column_name IN ('debit', 'credit', 'amount', 'is_way4_posted') THEN read_number(cell) IS NULL
    WHEN column_name IN ('gl_date', 'action_date_utc', 'created') THEN read_time(cell) IS NULL
    WHEN column_name = 'settl_amount' THEN p.settl_amount IS NULL
    WHEN column_name = 'trans_date' THEN p.trans_date IS NULL END
