SELECT payment_type, count(*) AS row_count, sum(amount)::DECIMAL(30, 4) AS total_amount
FROM txn_clean
GROUP BY ALL
