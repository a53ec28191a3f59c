WITH judged AS (
    SELECT *, contract_number IN (SELECT target_number FROM cms_clean) AS has_posting,
           bool_or(is_way4_posted = 1) OVER (PARTITION BY contract_number) AS any_posted
    FROM txn_clean
    WHERE contract_number <> '')
SELECT row_id, contract_number, amount,
       if(has_posting, 'unposted_but_present', 'posted_but_absent') AS conflict
FROM judged
WHERE (is_way4_posted = 1 AND NOT has_posting)
   OR (is_way4_posted = 0 AND has_posting AND NOT any_posted)
