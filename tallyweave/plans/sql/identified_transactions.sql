-- The transactions that can be recognised when they are exported again.
SELECT t.*, r.exported_at
FROM txn_clean t
JOIN txn_raw r USING (row_id)
WHERE t.contract_number <> '' AND t.rrn_auth <> ''
