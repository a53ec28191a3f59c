SELECT row_id, account, clean_description AS description,
       substr(clean_description, 1, 14) AS description_first_14, reference, debit, credit,
       CAST(debit - credit AS DECIMAL(21, 4)) AS amount, gl_date,
       strftime(gl_date, '%Y-%m-%d') AS transaction_date,
       concat(account, '|', description_first_14, '|',
              regexp_replace(CAST(credit AS VARCHAR), '0{1,3}$', ''), '|',
              transaction_date) AS recon_key
FROM typed_journal_lines
QUALIFY row_id = min(row_id) OVER (PARTITION BY account, description_first_14, credit, gl_date)
