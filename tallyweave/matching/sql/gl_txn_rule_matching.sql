WITH items AS (
    SELECT report_group = 'GL' AS is_line, row_id, nullif(match_key, '') AS ref, amount,
           transaction_date AS day
    FROM common_ledger
    WHERE report_group IN ('GL', 'Transactions')),
free_1 AS (
    SELECT *, row_number() OVER (PARTITION BY is_line, ref, amount, day ORDER BY row_id) AS place
    FROM items),
pass_1 AS (
    SELECT g.row_id AS gl_row_id, t.row_id AS txn_row_id, 1 AS match_pass, amount
    FROM free_1 g JOIN free_1 t USING (ref, amount, day, place)
    WHERE g.is_line AND NOT t.is_line AND amount <> 0),
free_2 AS (
    SELECT *, row_number() OVER (PARTITION BY is_line, ref, amount ORDER BY row_id) AS place
    FROM items
    WHERE if(is_line, row_id NOT IN (SELECT gl_row_id FROM pass_1),
             row_id NOT IN (SELECT txn_row_id FROM pass_1))),
pass_2 AS (
    SELECT g.row_id AS gl_row_id, t.row_id AS txn_row_id, 2 AS match_pass, amount
    FROM free_2 g JOIN free_2 t USING (ref, amount, place)
    WHERE g.is_line AND NOT t.is_line AND amount <> 0),
free_3 AS (
    SELECT *, count(*) OVER (PARTITION BY is_line, amount, day) AS alike
    FROM free_2
    WHERE if(is_line, row_id NOT IN (SELECT gl_row_id FROM pass_2),
             row_id NOT IN (SELECT txn_row_id FROM pass_2))),
pass_3 AS (
    SELECT g.row_id AS gl_row_id, t.row_id AS txn_row_id, 3 AS match_pass, amount
    FROM free_3 g JOIN free_3 t USING (amount, day, alike)
    WHERE g.is_line AND NOT t.is_line AND amount <> 0 AND alike = 1)
SELECT * FROM pass_1
UNION ALL SELECT * FROM pass_2
UNION ALL SELECT * FROM pass_3
UNION ALL
SELECT if(is_line, row_id, NULL), if(is_line, NULL, row_id), NULL, amount
FROM free_3
WHERE if(is_line, row_id NOT IN (SELECT gl_row_id FROM pass_3),
         row_id NOT IN (SELECT txn_row_id FROM pass_3))
