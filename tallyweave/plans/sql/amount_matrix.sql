SELECT match_key, sum(if(report_group = 'GL', amount, 0))::DECIMAL(30, 4) AS gl_amount,
       sum(if(report_group = 'Checkout', amount, 0))::DECIMAL(30, 4) AS checkout_amount,
       sum(if(report_group = 'Transactions', amount, 0))::DECIMAL(30, 4) AS transactions_amount,
       sum(if(report_group = 'CMS', amount, 0))::DECIMAL(30, 4) AS cms_amount
FROM common_ledger
GROUP BY match_key
