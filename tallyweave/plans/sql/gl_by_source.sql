SELECT source_group, count(*) AS row_count,
       sum(debit)::DECIMAL(30, 4) AS debit, sum(credit)::DECIMAL(30, 4) AS credit,
       sum(debit - credit)::DECIMAL(30, 4) AS net
FROM gl_report_lines
GROUP BY source_group
