SELECT row_id, account, raw_description AS description,
       substr(raw_description, 1, 14) AS description_first_14,
       invoice_description, debit, credit, gl_date,
       CASE WHEN journal_source IN ('TASHEEL', 'TAQSEET2', 'AutoCopy') THEN 'Auto'
            WHEN journal_source IN ('Manual', 'Spreadsheet') THEN 'Manual'
            ELSE journal_source END AS source_group
FROM typed_journal_lines
QUALIFY row_id = min(row_id) OVER (PARTITION BY account, description_first_14, credit, gl_date)
