WITH dated AS (
    SELECT match_key, report_group, left(transaction_date, 7) AS month,
           if(report_group = 'GL', amount, 0) AS booked, if(report_group = 'GL', 0, amount) AS paid
    FROM common_ledger
    WHERE report_group IN ('GL', 'Transactions') AND match_key <> ''
      AND transaction_date IS NOT NULL)
SELECT match_key, month, sum(booked)::DECIMAL(30, 4) AS gl_amount,
       sum(paid)::DECIMAL(30, 4) AS transactions_amount,
       sum(booked - paid)::DECIMAL(30, 4) AS difference
FROM dated
WHERE match_key IN (SELECT match_key FROM dated GROUP BY match_key
                    HAVING count(DISTINCT report_group) = 2 AND sum(booked) = sum(paid))
GROUP BY match_key, month
HAVING difference <> 0
