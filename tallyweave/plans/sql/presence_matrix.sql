SELECT match_key, bool_or(report_group = 'GL')::INT AS in_gl,
       bool_or(report_group = 'Checkout')::INT AS in_checkout,
       bool_or(report_group = 'Transactions')::INT AS in_transactions,
       bool_or(report_group = 'CMS')::INT AS in_cms
FROM common_ledger
GROUP BY match_key
