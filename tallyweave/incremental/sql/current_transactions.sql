SELECT contract_number, rrn_auth, rrn_capt, row_id, way4_ref, is_way4_posted, amount, created,
       min(exported_at) OVER (PARTITION BY contract_number, rrn_auth, rrn_capt) AS first_exported_at
FROM identified_transactions
QUALIFY row_number() OVER (
    PARTITION BY contract_number, rrn_auth, rrn_capt ORDER BY exported_at DESC, row_id DESC) = 1
