WITH sightings (feed, cell, exported_at) AS (
    SELECT 'gl', reference, exported_at FROM typed_journal_lines
    UNION ALL SELECT 'checkout', reference, exported_at FROM checkout_raw
    UNION ALL SELECT 'txn', contract_number, exported_at FROM txn_raw
    UNION ALL SELECT 'cms', target_number, exported_at FROM cms_raw)
SELECT trimmed(cell) AS match_key, min(exported_at) FILTER (feed = 'gl') AS gl_seen_at,
       min(exported_at) FILTER (feed = 'checkout') AS checkout_seen_at,
       min(exported_at) FILTER (feed = 'txn') AS transactions_seen_at,
       min(exported_at) FILTER (feed = 'cms') AS cms_seen_at,
       count(DISTINCT feed)::INT AS available_count,
       if(available_count = 4,
          greatest(gl_seen_at, checkout_seen_at, transactions_seen_at, cms_seen_at),
          NULL) AS completed_at
FROM sightings
GROUP BY 1
