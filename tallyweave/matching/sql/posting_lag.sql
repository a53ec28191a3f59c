SELECT t.row_id AS txn_row_id, contract_number, p.row_id AS cms_row_id,
       date_diff('minute', date_trunc('minute', created), trans_date) AS lag_minutes
FROM txn_clean t
LEFT JOIN cms_clean p
  ON target_number = contract_number AND trans_date >= date_trunc('minute', created)
WHERE is_way4_posted = 1 AND contract_number <> '' AND created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.row_id ORDER BY trans_date, p.row_id) = 1
