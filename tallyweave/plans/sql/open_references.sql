-- The non-blank keys that some source lacks, with the most money that any source has on them.
SELECT *, greatest(abs(gl_amount), abs(checkout_amount), abs(transactions_amount),
                   abs(cms_amount)) AS exposure
FROM match_status
WHERE match_key <> '' AND available_count < 4
