SELECT 'gl_report' AS report, 'Summary' AS table_name, count(*) AS row_count FROM gl_summary
UNION ALL SELECT 'gl_report', 'By_Source', count(*) FROM gl_by_source
UNION ALL SELECT 'gl_report', 'Clean_Data', count(*) FROM gl_report_lines
UNION ALL SELECT 'checkout_report', 'Summary', count(*) FROM checkout_summary
UNION ALL SELECT 'checkout_report', 'Payment_Recon', count(*) FROM payment_recon
UNION ALL SELECT 'checkout_report', 'Unmatched_Captures', count(*) FROM unmatched_payments
          WHERE side = 'capture'
UNION ALL SELECT 'checkout_report', 'Unmatched_Refunds', count(*) FROM unmatched_payments
          WHERE side = 'refund'
UNION ALL SELECT 'checkout_report', 'By_Action_Type', count(*) FROM checkout_by_action_type
UNION ALL SELECT 'checkout_report', 'By_Payment_Method', count(*) FROM checkout_by_payment_method
UNION ALL SELECT 'checkout_report', 'Daily_Summary', count(*) FROM checkout_daily
UNION ALL SELECT 'checkout_report', 'Clean_Data', count(*) FROM checkout_clean
UNION ALL SELECT 'transaction_report', 'Summary', count(*) FROM txn_summary
UNION ALL SELECT 'transaction_report', 'By_Posting_Status', count(*) FROM txn_by_posting_status
UNION ALL SELECT 'transaction_report', 'By_Payment_Type', count(*) FROM txn_by_payment_type
UNION ALL SELECT 'transaction_report', 'Daily_Summary', count(*) FROM txn_daily
UNION ALL SELECT 'transaction_report', 'Not_Posted', count(*) FROM txn_posting_split
          WHERE side = 'Not_Posted'
UNION ALL SELECT 'transaction_report', 'Posted', count(*) FROM txn_posting_split
          WHERE side = 'Posted'
UNION ALL SELECT 'transaction_report', 'Duplicate_RRNAuth', count(*) FROM txn_duplicate_rrns
          WHERE checked_column = 'rrn_auth'
UNION ALL SELECT 'transaction_report', 'Duplicate_RRNCapt', count(*) FROM txn_duplicate_rrns
          WHERE checked_column = 'rrn_capt'
UNION ALL SELECT 'transaction_report', 'Duplicate_WAY4Ref', count(*) FROM txn_duplicate_posted_refs
UNION ALL SELECT 'transaction_report', 'Clean_Data', count(*) FROM txn_clean
UNION ALL SELECT 'cms_report', 'Summary', count(*) FROM cms_summary
UNION ALL SELECT 'cms_report', 'By_Transaction_Type', count(*) FROM cms_by_transaction_type
UNION ALL SELECT 'cms_report', 'Daily_Summary', count(*) FROM cms_daily
UNION ALL SELECT 'cms_report', 'Duplicate_Targets', count(*) FROM cms_duplicate_targets
UNION ALL SELECT 'cms_report', 'Clean_Data', count(*) FROM cms_clean
UNION ALL SELECT 'presence_report', 'Summary', count(*) FROM presence_summary
UNION ALL SELECT 'presence_report', 'Match_Status_All', count(*) FROM match_status
UNION ALL SELECT 'presence_report', 'Matched_All', count(*) FROM match_status
          WHERE available_count = 4
UNION ALL SELECT 'presence_report', 'Partial_Matches', count(*) FROM match_status
          WHERE available_count IN (2, 3)
UNION ALL SELECT 'presence_report', 'Completely_Not_Matched', count(*) FROM match_status
          WHERE available_count = 1
UNION ALL SELECT 'presence_report', 'All_Clean_Data', count(*) FROM common_ledger
UNION ALL SELECT 'chain_report', 'Summary', count(*) FROM chain_control_totals
UNION ALL SELECT 'chain_report', 'Full_Left_Join', count(*) FROM chain_rows
UNION ALL SELECT 'chain_report', 'Fully_Matched', count(*) FROM chain_rows
          WHERE overall_status = 'Fully Matched'
UNION ALL SELECT 'chain_report', 'Partial_Not_Matched', count(*) FROM chain_rows
          WHERE overall_status <> 'Fully Matched'
