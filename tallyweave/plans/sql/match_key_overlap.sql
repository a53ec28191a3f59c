WITH mentions (side, cell) AS (
    SELECT 'contract_number', contract_number FROM txn_raw
    UNION ALL SELECT 'way4_ref', way4_ref FROM txn_raw
    UNION ALL SELECT 'gl_reference', reference FROM gl_clean
    UNION ALL SELECT 'gl_first_14', description_first_14 FROM gl_report_lines
    UNION ALL SELECT 'checkout_reference', reference FROM checkout_raw
    UNION ALL SELECT 'cms_target', target_number FROM cms_raw),
counts AS (
    SELECT side, trimmed(cell) AS bare, count(*) AS n FROM mentions WHERE bare <> '' GROUP BY 1, 2),
pairs AS (
    SELECT txn_column,
           unnest(['gl_reference', 'gl_first_14', 'checkout_reference', 'cms_target']) AS other_column
    FROM (VALUES ('contract_number'), ('way4_ref')) AS identifiers (txn_column))
SELECT txn_column, other_column, count(ours.n) AS txn_keys,
       (SELECT count(*) FROM counts WHERE side = other_column) AS other_keys,
       count(theirs.n) AS shared_keys, coalesce(sum(ours.n * theirs.n), 0)::BIGINT AS pair_count
FROM pairs
LEFT JOIN counts ours ON ours.side = txn_column
LEFT JOIN counts theirs ON theirs.side = other_column AND theirs.bare = ours.bare
GROUP BY txn_column, other_column
