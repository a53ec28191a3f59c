SELECT coalesce(report_name, 'Grand Total') AS label, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(30, 4) AS total_amount,
       count(DISTINCT recon_key) AS unique_recon_keys
FROM common_ledger
GROUP BY ROLLUP (report_name)
