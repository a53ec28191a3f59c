WITH named AS (
    SELECT *, ['CMS', 'GL', 'Transactions', 'Checkout'] AS sources,
           list_where(sources, [in_cms = 1, in_gl = 1, in_transactions = 1, in_checkout = 1]) AS present,
           list_where(sources, [in_cms = 0, in_gl = 0, in_transactions = 0, in_checkout = 0]) AS missing
    FROM match_status)
SELECT CASE available_count
           WHEN 4 THEN 'Matched in All Reports'
           WHEN 1 THEN 'Available only in ' || present[1]
           ELSE 'Available in ' || array_to_string(present, ' and ')
                || ' but Not Available in ' || array_to_string(missing, ' and ')
       END AS pattern,
       count(*) AS key_count, sum(gl_amount)::DECIMAL(30, 4) AS gl_amount,
       sum(checkout_amount)::DECIMAL(30, 4) AS checkout_amount,
       sum(transactions_amount)::DECIMAL(30, 4) AS transactions_amount,
       sum(cms_amount)::DECIMAL(30, 4) AS cms_amount
FROM named
GROUP BY 1
