SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
       unnest(['Rows before duplicate removal', 'Rows after duplicate removal',
               'Duplicate rows removed', 'Total Debit after duplicate removal',
               'Total Credit after duplicate removal',
               'Net Balance after duplicate removal']) AS particulars,
       unnest([found, kept, found - kept, debit, credit, debit - credit])::DECIMAL(30, 4) AS value
FROM (SELECT (SELECT count(*) FROM typed_journal_lines) AS found, count(*) AS kept,
             coalesce(sum(debit), 0) AS debit, coalesce(sum(credit), 0) AS credit
      FROM gl_report_lines)
