SELECT gl_row_id, trimmed(description_first_14) AS chain_key, count(*) AS trail_rows,
       count(DISTINCT txn_row_id) AS transaction_count, count(DISTINCT cms_row_id) AS posting_count,
       count(DISTINCT checkout_row_id) AS action_count,
       bool_or(overall_status = 'Fully Matched') AS fully_matched
FROM chain_rows
JOIN gl_report_lines ON row_id = gl_row_id
GROUP BY 1, 2
