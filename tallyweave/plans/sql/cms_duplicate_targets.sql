SELECT row_id, target_number, count(*) OVER (PARTITION BY target_number) AS occurrences,
       settl_amount, trans_date, trans_type
FROM cms_clean
QUALIFY occurrences > 1
