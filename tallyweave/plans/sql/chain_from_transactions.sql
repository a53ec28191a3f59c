SELECT t.row_id AS txn_row_id, g.row_id AS gl_row_id, p.row_id AS cms_row_id,
       a.row_id AS checkout_row_id, debit, credit, t.amount AS txn_amount, settl_amount,
       settlement_amount,
       if(g.row_id IS NULL, 'Not Matched', 'Matched') AS transaction_match,
       if(p.row_id IS NULL, 'Not Matched', 'Matched') AS cms_match,
       if(a.row_id IS NULL, 'Not Matched', 'Matched') AS checkout_match,
       if('Not Matched' IN (transaction_match, cms_match, checkout_match),
          'Partially/Not Matched', 'Fully Matched') AS overall_status
FROM txn_clean t
LEFT JOIN gl_report_lines g ON nullif(contract_number, '') = trimmed(description_first_14)
LEFT JOIN cms_clean p ON nullif(target_number, '') = contract_number
LEFT JOIN checkout_clean a ON nullif(reference, '') = way4_ref
