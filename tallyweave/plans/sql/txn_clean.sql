WITH typed AS (
    SELECT row_id, trimmed(contract_number) AS contract_number, trimmed(rrn_auth) AS rrn_auth,
           trimmed(rrn_capt) AS rrn_capt, trimmed(way4_ref) AS way4_ref,
           coalesce(read_number(is_way4_posted), 0) AS is_way4_posted,
           trimmed(payment_type) AS payment_type, coalesce(read_number(amount), 0) AS amount,
           read_time(created) AS created
    FROM txn_raw)
SELECT *, strftime(created, '%Y-%m-%d') AS created_date,
       strftime(created, '%Y-%m-%d %H:%M:%S') AS created_datetime,
       concat(contract_number, '|', rrn_capt, '|', way4_ref) AS recon_key
FROM typed
