-- The common ledger with the time at which each row was exported.
SELECT *
FROM common_ledger
JOIN (SELECT 'GL' AS report_group, row_id, exported_at FROM gl_raw
      UNION ALL SELECT 'Checkout', row_id, exported_at FROM checkout_raw
      UNION ALL SELECT 'Transactions', row_id, exported_at FROM txn_raw
      UNION ALL SELECT 'CMS', row_id, exported_at FROM cms_raw) USING (report_group, row_id)
