WITH days AS (
    SELECT transaction_date, sum(if(report_group = 'GL', amount, 0))::DECIMAL(30, 4) AS gl_amount,
           sum(if(report_group = 'Checkout', amount, 0))::DECIMAL(30, 4) AS checkout_amount,
           sum(if(report_group = 'Transactions', amount, 0))::DECIMAL(30, 4) AS transactions_amount,
           sum(if(report_group = 'CMS', amount, 0))::DECIMAL(30, 4) AS cms_amount,
           (gl_amount - checkout_amount)::DECIMAL(30, 4) AS gap
    FROM common_ledger
    GROUP BY transaction_date)
SELECT *, (sum(gap) OVER (ORDER BY transaction_date NULLS LAST))::DECIMAL(30, 4) AS running_gap
FROM days
