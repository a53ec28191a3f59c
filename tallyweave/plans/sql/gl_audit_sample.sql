WITH laid_out AS (
    SELECT row_id, reference, amount,
           CAST(sum(abs(amount)) OVER (ORDER BY row_id) AS DECIMAL(30, 4)) AS running_total
    FROM gl_clean)
SELECT *, CAST(floor(running_total + 12500)::HUGEINT // 25000
               - floor(running_total - abs(amount) + 12500)::HUGEINT // 25000 AS BIGINT) AS hits
FROM laid_out
WHERE hits > 0
