SELECT missing_from, (row_number() OVER by_size)::INT AS place, match_key, exposure, available_count
FROM (SELECT *, unnest(['GL', 'Checkout', 'Transactions', 'CMS']) AS missing_from,
             unnest([in_gl, in_checkout, in_transactions, in_cms]) AS held
      FROM open_references)
WHERE held = 0
WINDOW by_size AS (PARTITION BY missing_from ORDER BY exposure DESC, match_key)
QUALIFY place <= 100
