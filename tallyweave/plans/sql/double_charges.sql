WITH captures AS (
    SELECT *, action_date_utc AS moment
    FROM checkout_clean
    WHERE is_approved AND action_type = 'Capture' AND amount > 0
      AND reference <> '' AND payment_id <> '')
SELECT c.row_id, reference, c.payment_id, amount,
       e.row_id AS earlier_row_id, e.payment_id AS earlier_payment_id
FROM captures c
JOIN captures e USING (reference, currency_symbol, amount)
WHERE e.payment_id <> c.payment_id
  AND e.moment >= c.moment - INTERVAL 600 SECOND
  AND (e.moment < c.moment OR e.moment = c.moment AND e.row_id < c.row_id)
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY e.moment DESC, e.row_id DESC) = 1
