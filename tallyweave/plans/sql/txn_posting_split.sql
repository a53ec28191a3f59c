SELECT row_id, if(is_way4_posted = 1, 'Posted', 'Not_Posted') AS side,
       contract_number, way4_ref, amount, created
FROM txn_clean
WHERE is_way4_posted IN (0, 1)
