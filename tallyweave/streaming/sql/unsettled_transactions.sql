SELECT row_id AS txn_row_id, contract_number, amount,
       date_trunc('minute', created) + INTERVAL 72 HOUR AS due_at
FROM txn_clean
WHERE is_way4_posted = 1 AND contract_number <> '' AND created IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM cms_clean
      WHERE target_number = contract_number
        AND trans_date BETWEEN date_trunc('minute', created)
                           AND date_trunc('minute', created) + INTERVAL 72 HOUR)
