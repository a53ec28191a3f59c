SELECT match_status,
       CASE WHEN days IS NULL THEN 'undated' WHEN days < 0 THEN 'future' WHEN days <= 7 THEN '0-7'
            WHEN days <= 30 THEN '8-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            ELSE 'over 90' END AS age_band,
       count(*) AS key_count, sum(exposure)::DECIMAL(30, 4) AS exposure
FROM open_references
JOIN (SELECT match_key, DATE '2025-05-01' - min(transaction_date)::DATE AS days
      FROM common_ledger GROUP BY match_key) USING (match_key)
GROUP BY 1, 2
