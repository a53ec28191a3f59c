SELECT reference, payment_id, recon_key, latest_action_date,
       min_by(currency_symbol, row_id) AS currency,
       sum(greatest(settlement_amount, 0))::DECIMAL(30, 4) AS capture_amount,
       sum(greatest(-settlement_amount, 0))::DECIMAL(30, 4) AS refund_amount,
       sum(settlement_amount)::DECIMAL(30, 4) AS net_amount, count(action_id) AS total_rows,
       min(action_date_utc) AS first_date, max(action_date_utc) AS last_date
FROM checkout_clean
GROUP BY ALL
