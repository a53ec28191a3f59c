SELECT row_id, way4_ref, count(*) OVER (PARTITION BY way4_ref) AS occurrences,
       contract_number, amount
FROM txn_clean
WHERE is_way4_posted = 1
QUALIFY occurrences > 1
