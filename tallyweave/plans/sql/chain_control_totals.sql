SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total GL rows', 'Transaction matched', 'CMS matched', 'Checkout matched',
               'Fully matched rows', 'Partial/Not matched rows']) AS particulars,
       unnest(figures) AS value
FROM (SELECT [count(DISTINCT gl_row_id), count(txn_row_id), count(cms_row_id),
              count(checkout_row_id), count(*) FILTER (overall_status = 'Fully Matched'),
              count(*) FILTER (overall_status <> 'Fully Matched')] AS figures
      FROM chain_rows)
