SELECT report_group, transaction_date,
       count(*) FILTER (exported_at < TIMESTAMP '2025-04-01') AS rows_before,
       sum(if(exported_at < TIMESTAMP '2025-04-01', amount, 0))::DECIMAL(30, 4) AS amount_before,
       count(*) AS rows_after, sum(amount)::DECIMAL(30, 4) AS amount_after
FROM ledger_with_arrivals
WHERE transaction_date < '2025-04-01'
GROUP BY report_group, transaction_date
HAVING rows_after > rows_before
