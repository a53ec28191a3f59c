WITH counted AS (
    SELECT a, b,
           (SELECT count(*) FROM source_keys x JOIN source_keys y USING (match_key)
            WHERE x.report_group = a AND y.report_group = b) AS shared,
           (SELECT map(list(report_group), list(available_count)) FROM source_coverage) AS held
    FROM (VALUES ('GL', 'CMS'), ('GL', 'Transactions'), ('GL', 'Checkout'), ('CMS', 'Transactions'),
                 ('CMS', 'Checkout'), ('Transactions', 'Checkout')) AS pairs (a, b))
SELECT a || ' vs ' || b AS label, shared AS matched_in_both,
       if('GL' IN (a, b), held['GL'] - shared, NULL) AS only_in_gl,
       if('CMS' IN (a, b), held['CMS'] - shared, NULL) AS only_in_cms,
       if('Transactions' IN (a, b), held['Transactions'] - shared, NULL) AS only_in_transactions,
       if('Checkout' IN (a, b), held['Checkout'] - shared, NULL) AS only_in_checkout
FROM counted
