SELECT transaction_date, count(*) AS row_count, sum(settl_amount)::DECIMAL(30, 4) AS total_amount
FROM cms_clean
WHERE trans_date IS NOT NULL
GROUP BY ALL
