WITH per_export AS (
    SELECT *
    FROM identified_transactions
    QUALIFY row_id = max(row_id) OVER (
        PARTITION BY contract_number, rrn_auth, rrn_capt, exported_at)),
openings AS (
    SELECT *
    FROM per_export
    QUALIFY is_way4_posted IS DISTINCT FROM lag(is_way4_posted) OVER (
        PARTITION BY contract_number, rrn_auth, rrn_capt ORDER BY exported_at))
SELECT contract_number, rrn_auth, rrn_capt, (row_number() OVER history)::INT AS version_number,
       is_way4_posted, exported_at AS valid_from, lead(exported_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY contract_number, rrn_auth, rrn_capt ORDER BY exported_at)
