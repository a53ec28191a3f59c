SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total rows', 'Total settlement amount', 'Unique target numbers',
               'Duplicate target rows', 'Earliest transaction date',
               'Latest transaction date']) AS particulars,
       unnest(figures)::DECIMAL(30, 4) AS value, unnest(times) AS value_text
FROM (SELECT [count(*), coalesce(sum(settl_amount), 0), count(DISTINCT target_number),
              (SELECT count(*) FROM cms_duplicate_targets)] AS figures,
             [NULL, NULL, NULL, NULL, min(transaction_datetime), max(transaction_datetime)] AS times
      FROM cms_clean)
