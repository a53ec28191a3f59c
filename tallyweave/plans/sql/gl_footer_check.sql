WITH marked AS (
    SELECT exported_at, invoice_description IS NOT DISTINCT FROM 'Total' AS is_footer,
           NOT is_footer AND coalesce(account, description, invoice_description, debit, credit,
                                      gl_date, journal_source) IS NOT NULL AS is_line,
           coalesce(read_number(debit), 0) AS dr, coalesce(read_number(credit), 0) AS cr
    FROM gl_raw)
SELECT exported_at, count(*) FILTER (is_line) AS line_count,
       coalesce(sum(dr) FILTER (is_line), 0)::DECIMAL(30, 4) AS line_debit,
       coalesce(sum(cr) FILTER (is_line), 0)::DECIMAL(30, 4) AS line_credit,
       (sum(dr) FILTER (is_footer))::DECIMAL(30, 4) AS footer_debit,
       (sum(cr) FILTER (is_footer))::DECIMAL(30, 4) AS footer_credit,
       CASE WHEN footer_debit IS NULL THEN 'no_footer'
            WHEN footer_debit = line_debit AND footer_credit = line_credit THEN 'balanced'
            ELSE 'unbalanced' END AS status
FROM marked
GROUP BY exported_at
