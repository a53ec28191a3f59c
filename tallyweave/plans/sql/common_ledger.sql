WITH stacked (report_group, report_name, row_id, recon_key, reference, transaction_date, amount) AS (
    SELECT 'GL', 'GL / Account', row_id, recon_key, reference, transaction_date, amount
    FROM gl_clean
    UNION ALL
    SELECT 'Checkout', 'Checkout', row_id, recon_key, reference, action_date, settlement_amount
    FROM checkout_clean
    UNION ALL
    SELECT 'Transactions', 'CKO Transaction', row_id, recon_key, contract_number, created_date, amount
    FROM txn_clean
    UNION ALL
    SELECT 'CMS', 'CMS Posted', row_id, recon_key, target_number, transaction_date, settl_amount
    FROM cms_clean)
SELECT report_group, row_id, report_name, recon_key, reference, trimmed(reference) AS match_key,
       transaction_date, amount
FROM stacked
