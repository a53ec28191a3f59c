SELECT * REPLACE (coalesce(settl_amount, 0) AS settl_amount),
       strftime(trans_date, '%Y-%m-%d') AS transaction_date,
       strftime(trans_date, '%Y-%m-%d %H:%M:%S') AS transaction_datetime,
       target_number AS recon_key
FROM typed_postings
