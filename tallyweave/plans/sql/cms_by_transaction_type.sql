SELECT trans_type, count(*) AS row_count, sum(settl_amount)::DECIMAL(30, 4) AS total_amount
FROM cms_clean
GROUP BY ALL
