WITH payments AS (
    SELECT *, nullif(ltrim(if(amount < 0, rrn_auth, rrn_capt), '0'), '') AS number
    FROM txn_clean
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY contract_number, rrn_auth, rrn_capt, amount, created)),
sales AS (
    SELECT * FROM payments WHERE amount > 0 QUALIFY row_id = min(row_id) OVER (PARTITION BY number))
SELECT r.row_id, r.contract_number, r.amount, r.created,
       s.row_id AS sale_row_id, s.amount AS sale_amount,
       if(s.row_id IS NULL, NULL, -sum(r.amount) OVER same_sale)::DECIMAL(30, 4) AS sale_refunded,
       CASE WHEN s.row_id IS NULL THEN 'no_sale'
            WHEN s.contract_number <> r.contract_number THEN 'other_contract'
            WHEN s.created > r.created THEN 'before_sale'
            WHEN sale_refunded > s.amount THEN 'over_refunded'
            ELSE 'traced' END AS finding
FROM payments r
LEFT JOIN sales s USING (number)
WHERE r.amount < 0
WINDOW same_sale AS (PARTITION BY s.row_id)
