WITH owed AS (
    SELECT row_id, contract_number, amount,
           sum(amount) OVER (
               PARTITION BY contract_number ORDER BY created NULLS LAST, row_id) AS upto
    FROM txn_clean
    WHERE is_way4_posted = 1 AND amount > 0 AND contract_number <> ''),
paid AS (
    SELECT row_id, target_number AS contract_number, settl_amount AS amount,
           sum(settl_amount) OVER (
               PARTITION BY target_number ORDER BY trans_date NULLS LAST, row_id) AS upto
    FROM cms_clean
    WHERE settl_amount > 0 AND target_number <> ''),
passed AS (
    SELECT o.row_id AS txn_row_id, p.row_id AS cms_row_id, contract_number,
           least(o.upto, p.upto) - greatest(o.upto - o.amount, p.upto - p.amount) AS part
    FROM owed o JOIN paid p USING (contract_number)
    WHERE part > 0),
shares AS (
    SELECT * FROM passed
    UNION ALL
    SELECT row_id, NULL, contract_number,
           amount - (SELECT coalesce(sum(part), 0) FROM passed WHERE txn_row_id = row_id)
    FROM owed
    UNION ALL
    SELECT NULL, row_id, contract_number,
           amount - (SELECT coalesce(sum(part), 0) FROM passed WHERE cms_row_id = row_id)
    FROM paid)
SELECT txn_row_id, cms_row_id, contract_number, part::DECIMAL(20, 4) AS amount
FROM shares
WHERE part > 0
