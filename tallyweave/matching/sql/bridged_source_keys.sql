-- Each source's total per key, with gateway order numbers counted under their contract.
WITH orders AS (
    SELECT 'Checkout' AS report_group, way4_ref AS match_key, min(contract_number) AS contract
    FROM txn_clean
    WHERE way4_ref <> '' AND contract_number <> ''
      AND NOT regexp_matches(way4_ref, '\p{Nd}{3}-[A-Za-z]-\p{Nd}')
    GROUP BY way4_ref
    HAVING count(DISTINCT contract_number) = 1)
SELECT report_group, coalesce(contract, match_key) AS match_key, sum(amount) AS amount
FROM common_ledger
LEFT JOIN orders USING (report_group, match_key)
GROUP BY 1, 2
