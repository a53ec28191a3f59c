SELECT match_key, count(*)::INT AS available_count,
       first(report_group ORDER BY amount, precedence) AS low_source, min(amount) AS low_amount,
       first(report_group ORDER BY amount DESC, precedence) AS high_source,
       max(amount) AS high_amount, (high_amount - low_amount)::DECIMAL(30, 4) AS spread
FROM (SELECT *, list_position(['GL', 'Checkout', 'Transactions', 'CMS'], report_group) AS precedence
      FROM source_keys)
WHERE match_key <> ''
GROUP BY match_key
HAVING spread > 0.01
