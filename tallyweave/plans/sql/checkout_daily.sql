SELECT action_date, count(action_id) AS row_count,
       sum(greatest(settlement_amount, 0))::DECIMAL(30, 4) AS capture_amount,
       sum(greatest(-settlement_amount, 0))::DECIMAL(30, 4) AS refund_amount,
       sum(settlement_amount)::DECIMAL(30, 4) AS net_amount
FROM checkout_clean
GROUP BY ALL
