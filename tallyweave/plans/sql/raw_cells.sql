-- Every exported cell, with one uncounted row per column so that an empty table keeps its columns.
WITH padded_gl AS (SELECT * FROM gl_raw UNION ALL BY NAME SELECT NULL AS row_id),
padded_checkout AS (SELECT * FROM checkout_raw UNION ALL BY NAME SELECT NULL AS row_id),
padded_txn AS (SELECT * FROM txn_raw UNION ALL BY NAME SELECT NULL AS row_id),
padded_cms AS (SELECT * FROM cms_raw UNION ALL BY NAME SELECT NULL AS row_id)
SELECT 'gl_raw' AS table_name, row_id, column_name, cell
FROM padded_gl UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    account, description, invoice_description, debit, credit, gl_date, journal_source))
UNION ALL
SELECT 'checkout_raw', row_id, column_name, cell
FROM padded_checkout UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    action_id, payment_id, reference, action_type, response_description, payment_method_name,
    currency_symbol, amount, action_date_utc))
UNION ALL
SELECT 'txn_raw', row_id, column_name, cell
FROM padded_txn UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    contract_number, rrn_auth, rrn_capt, way4_ref, is_way4_posted, payment_type, amount, created))
UNION ALL
SELECT 'cms_raw', row_id, column_name, cell
FROM padded_cms UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    target_number, settl_amount, trans_date, trans_type))
