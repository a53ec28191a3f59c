WITH named AS (
    SELECT *, in_gl + in_checkout + in_transactions + in_cms AS available_count,
           concat_ws(' and ', if(in_gl = 1, 'GL', NULL), if(in_checkout = 1, 'Checkout', NULL),
                     if(in_transactions = 1, 'Transactions', NULL),
                     if(in_cms = 1, 'CMS', NULL)) AS present,
           concat_ws(' and ', if(in_gl = 0, 'GL', NULL), if(in_checkout = 0, 'Checkout', NULL),
                     if(in_transactions = 0, 'Transactions', NULL),
                     if(in_cms = 0, 'CMS', NULL)) AS missing
    FROM presence_matrix
    JOIN amount_matrix USING (match_key))
SELECT * EXCLUDE (present, missing),
       CASE available_count
           WHEN 4 THEN 'Matched in All Reports'
           WHEN 1 THEN 'Completely Not Matched - Available only in ' || present
           ELSE 'Partial Match - Available in ' || present || ' but Not Available in ' || missing
       END AS match_status
FROM named
