WITH distinct_actions AS (
    SELECT *, trimmed(action_id) AS id
    FROM checkout_clean
    QUALIFY id = '' OR row_id = min(row_id) OVER (PARTITION BY id))
SELECT payment_id,
       sum(if(action_type = 'Authorisation', amount, 0))::DECIMAL(30, 4) AS authorised,
       sum(if(action_type = 'Capture', amount, 0))::DECIMAL(30, 4) AS captured,
       sum(if(action_type = 'Refund', amount, 0))::DECIMAL(30, 4) AS refunded,
       captured > authorised AS over_captured, refunded > captured AS over_refunded,
       count(DISTINCT nullif(currency_symbol, '')) > 1 AS mixed_currency
FROM distinct_actions
WHERE is_approved AND payment_id <> ''
GROUP BY payment_id
HAVING over_captured OR over_refunded OR mixed_currency
