SELECT action_type, response_description, count(action_id) AS row_count,
       sum(amount)::DECIMAL(30, 4) AS amount,
       sum(settlement_amount)::DECIMAL(30, 4) AS settlement_amount
FROM checkout_clean
GROUP BY ALL
