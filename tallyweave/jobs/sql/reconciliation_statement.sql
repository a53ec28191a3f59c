WITH sides AS (
    SELECT other_source, coalesce(left(transaction_date, 7), '') AS month, match_key,
           sum(amount) FILTER (report_group = 'GL') AS ours,
           sum(amount) FILTER (report_group = other_source) AS theirs
    FROM common_ledger
    JOIN (VALUES ('Checkout'), ('Transactions'), ('CMS')) AS others (other_source)
        ON report_group IN ('GL', other_source)
    GROUP BY ALL),
items AS (
    SELECT *, coalesce(theirs, 0) - coalesce(ours, 0) AS difference,
           CASE WHEN match_key = '' THEN 'no_reference'
                WHEN count(theirs) OVER whole = 0 THEN 'only_in_gl'
                WHEN count(ours) OVER whole = 0 THEN 'only_in_other'
                WHEN difference = 0 THEN 'agreed'
                WHEN sum(ours) OVER whole = sum(theirs) OVER whole THEN 'timing'
                ELSE 'amount_difference' END AS cause
    FROM sides
    WINDOW whole AS (PARTITION BY other_source, match_key)),
shares AS (
    SELECT other_source, month, line_name,
           CASE line_name WHEN 'gl_total' THEN ours WHEN 'other_total' THEN theirs
                          WHEN cause THEN difference END AS share
    FROM items, unnest(['gl_total', 'no_reference', 'only_in_gl', 'only_in_other', 'agreed',
                        'timing', 'amount_difference', 'other_total']) AS names (line_name))
SELECT other_source, month, line_name, count(share) AS item_count,
       coalesce(sum(share), 0)::DECIMAL(30, 4) AS amount
FROM shares
GROUP BY ALL
