SELECT row_id::VARCHAR AS row_id, account, description, description_first_14,
       debit::VARCHAR AS debit, credit::VARCHAR AS credit,
       strftime(gl_date, '%Y-%m-%d %H:%M:%S') AS gl_date, source_group
FROM gl_report_lines
