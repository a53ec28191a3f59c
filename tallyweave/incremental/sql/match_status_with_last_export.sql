SELECT *
FROM match_status
JOIN (SELECT match_key, max(exported_at) AS last_exported_at
      FROM ledger_with_arrivals GROUP BY match_key) USING (match_key)
