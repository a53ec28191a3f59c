WITH typed AS (
    SELECT row_id, action_id, trimmed(payment_id) AS payment_id, trimmed(reference) AS reference,
           trimmed(action_type) AS action_type,
           trimmed(response_description) AS response_description,
           trimmed(payment_method_name) AS payment_method_name,
           trimmed(currency_symbol) AS currency_symbol,
           coalesce(read_number(amount), 0) AS amount,
           read_time(action_date_utc) AS action_date_utc
    FROM checkout_raw)
SELECT *, strftime(action_date_utc, '%Y-%m-%d') AS action_date,
       response_description = 'Approved' AS is_approved,
       CASE WHEN is_approved AND action_type = 'Capture' THEN amount
            WHEN is_approved AND action_type = 'Refund' THEN -amount
            ELSE 0 END AS settlement_amount,
       strftime(max(action_date_utc) OVER (PARTITION BY reference, payment_id), '%Y-%m-%d')
           AS latest_action_date,
       concat(reference, '|', payment_id, '|', latest_action_date) AS recon_key
FROM typed
