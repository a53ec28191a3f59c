SELECT report_group, count(match_key) AS available_count,
       (SELECT count(DISTINCT match_key) FROM source_keys) - count(match_key) AS not_available_count
FROM (VALUES ('CMS'), ('GL'), ('Transactions'), ('Checkout')) AS sources (report_group)
LEFT JOIN source_keys USING (report_group)
GROUP BY report_group
