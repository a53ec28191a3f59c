SELECT checked_column, row_id, rrn, count(*) OVER (PARTITION BY checked_column, rrn) AS occurrences,
       contract_number, amount
FROM (SELECT *, unnest(['rrn_auth', 'rrn_capt']) AS checked_column,
             unnest([rrn_auth, rrn_capt]) AS rrn
      FROM txn_clean)
QUALIFY occurrences > 1
