-- Journal lines with their cells read; footers and empty rows are gone, duplicates are not.
SELECT row_id, exported_at, account, invoice_description,
       coalesce(description, '') AS raw_description,
       replace(trimmed(description), chr(160), ' ') AS clean_description,
       split_part(clean_description, '::', 1) AS head,
       upper(coalesce(nullif(regexp_extract(head, '\p{Nd}{3}-[A-Za-z]-\p{Nd}+'), ''),
                      replace(trimmed(head), 'ß', 'SS'))) AS reference,
       coalesce(read_number(debit), 0) AS debit,
       coalesce(read_number(credit), 0) AS credit,
       read_time(gl_date) AS gl_date,
       trimmed(journal_source) AS journal_source
FROM gl_raw
WHERE coalesce(account, description, invoice_description, gl_raw.debit, gl_raw.credit,
               gl_raw.gl_date, gl_raw.journal_source) IS NOT NULL
  AND invoice_description IS DISTINCT FROM 'Total'
