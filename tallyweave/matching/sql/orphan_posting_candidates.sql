WITH orphans AS (
    SELECT * FROM cms_clean
    WHERE (target_number = '' OR target_number NOT IN (SELECT contract_number FROM txn_clean))
      AND trans_date IS NOT NULL AND settl_amount <> 0),
unposted AS (
    SELECT * FROM txn_clean
    WHERE contract_number = '' OR contract_number NOT IN (SELECT target_number FROM cms_clean))
SELECT p.row_id AS cms_row_id, settl_amount,
       count(t.row_id) OVER (PARTITION BY p.row_id) AS candidate_count,
       t.row_id AS txn_row_id, contract_number
FROM orphans p
LEFT JOIN unposted t
  ON amount BETWEEN settl_amount - 0.01 AND settl_amount + 0.01
 AND date_trunc('minute', created) BETWEEN trans_date - INTERVAL 72 HOUR AND trans_date
QUALIFY row_number() OVER (
    PARTITION BY p.row_id ORDER BY abs(amount - settl_amount), created DESC, t.row_id) = 1
