-- The ordinary totals, plus the rows that blank lines gain by pairing with blank transactions.
WITH blank AS (
    SELECT (SELECT count(*) FROM gl_report_lines WHERE trimmed(description_first_14) = '') AS lines,
           (SELECT greatest(count(*), 1) FROM cms_clean WHERE target_number = '') AS postings,
           count(*)::HUGEINT AS legs, count(a.row_id)::HUGEINT AS legs_with_action
    FROM txn_clean
    LEFT JOIN checkout_clean a ON nullif(reference, '') = way4_ref
    WHERE contract_number = '')
SELECT position, particulars,
       CAST(value + CASE position
           WHEN 4 THEN (SELECT lines * postings * legs_with_action FROM blank)
           WHEN 6 THEN (SELECT lines * greatest(postings * legs - 1, 0) FROM blank)
           ELSE 0 END AS DECIMAL(38, 0)) AS value
FROM chain_control_totals
