SELECT reference, payment_id, recon_key, capture_amount, refund_amount,
       CASE WHEN capture_amount > 0 AND refund_amount > 0 THEN 'captured_and_refunded'
            WHEN capture_amount > 0 THEN 'captured'
            WHEN refund_amount > 0 THEN 'refunded'
            ELSE 'unsettled' END AS payment_state
FROM payment_recon
