SELECT row_id, debit, first(row_id) OVER copies AS kept_row_id,
       first(debit) OVER copies AS kept_debit, debit <> kept_debit AS debit_differs
FROM typed_journal_lines
WINDOW copies AS (
    PARTITION BY account, substr(raw_description, 1, 14), credit, gl_date ORDER BY row_id)
QUALIFY row_id <> kept_row_id
