-- Each source's total for each key that it holds.
SELECT report_group, match_key, sum(amount)::DECIMAL(30, 4) AS amount
FROM common_ledger
GROUP BY ALL
