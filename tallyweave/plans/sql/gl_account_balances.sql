SELECT row_id, account, gl_date, amount,
       CAST(sum(amount) OVER (PARTITION BY account ORDER BY gl_date NULLS LAST, row_id)
            AS DECIMAL(30, 4)) AS balance
FROM gl_clean
