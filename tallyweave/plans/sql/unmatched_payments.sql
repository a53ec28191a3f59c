SELECT reference, payment_id, if(capture_amount > 0, 'capture', 'refund') AS side,
       capture_amount, refund_amount
FROM payment_recon
WHERE (capture_amount > 0) <> (refund_amount > 0)
