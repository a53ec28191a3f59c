SELECT date_trunc('hour', action_date_utc) AS hour_start, currency_symbol, count(*) AS action_count,
       sum(if(action_type = 'Capture', amount, 0))::DECIMAL(30, 4) AS capture_amount,
       sum(if(action_type = 'Refund', amount, 0))::DECIMAL(30, 4) AS refund_amount,
       (capture_amount - refund_amount)::DECIMAL(30, 4) AS net_amount
FROM checkout_clean
WHERE is_approved AND action_type IN ('Capture', 'Refund') AND action_date_utc IS NOT NULL
  AND row_id IN (SELECT min(row_id) FROM checkout_raw
                 GROUP BY action_id, payment_id, reference, action_type, response_description,
                          payment_method_name, currency_symbol, amount, action_date_utc)
GROUP BY 1, 2
