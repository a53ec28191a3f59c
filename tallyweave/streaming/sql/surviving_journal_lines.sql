SELECT row_id, account, description_first_14, credit, gl_date, debit
FROM gl_clean
