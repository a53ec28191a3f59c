WITH trails AS (
    SELECT gateway_key, g.row_id AS line, t.row_id AS txn, p.row_id AS posting, a.row_id AS act
    FROM gl_report_lines g
    CROSS JOIN (VALUES ('way4_ref'), ('contract_number')) AS choices (gateway_key)
    LEFT JOIN txn_clean t ON nullif(contract_number, '') = trimmed(description_first_14)
    LEFT JOIN cms_clean p ON target_number = contract_number
    LEFT JOIN checkout_clean a
        ON nullif(reference, '') = if(gateway_key = 'way4_ref', way4_ref, contract_number)),
ranked AS (
    SELECT txn_column AS gateway_key, shared_keys,
           row_number() OVER (ORDER BY shared_keys DESC, txn_column DESC) = 1 AS chosen
    FROM match_key_overlap
    WHERE other_column = 'checkout_reference'),
counted AS (
    SELECT gateway_key, shared_keys, chosen,
           [count(DISTINCT line), count(txn), count(posting), count(act),
            count(line) FILTER (posting IS NOT NULL AND act IS NOT NULL),
            count(line) FILTER (posting IS NULL OR act IS NULL)] AS figures
    FROM ranked LEFT JOIN trails USING (gateway_key)
    GROUP BY ALL)
SELECT gateway_key, unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Total GL rows', 'Transaction matched', 'CMS matched', 'Checkout matched',
               'Fully matched rows', 'Partial/Not matched rows']) AS particulars,
       unnest(figures) AS value, shared_keys, chosen
FROM counted
