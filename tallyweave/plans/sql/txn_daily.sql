SELECT created_date, count(*) AS row_count, sum(amount)::DECIMAL(30, 4) AS total_amount
FROM txn_clean
WHERE created IS NOT NULL
GROUP BY ALL
