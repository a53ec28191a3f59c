SELECT currency_symbol, month, payment_method_name,
       count(DISTINCT (reference, payment_id)) AS payment_count,
       sum(settlement_amount)::DECIMAL(30, 4) AS net_amount
FROM (SELECT *, coalesce(left(action_date, 7), '') AS month FROM checkout_clean)
GROUP BY currency_symbol, CUBE (month, payment_method_name)
