SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS position,
       unnest(['Total rows', 'Total amount', 'Posted rows', 'Posted amount', 'Not posted rows',
               'Not posted amount', 'Duplicate RRNAuth rows', 'Duplicate RRNCapt rows',
               'Duplicate WAY4Ref rows']) AS particulars,
       unnest(figures)::DECIMAL(30, 4) AS value
FROM (SELECT [count(*), coalesce(sum(amount), 0),
              count(*) FILTER (is_way4_posted = 1),
              coalesce(sum(amount) FILTER (is_way4_posted = 1), 0),
              count(*) FILTER (is_way4_posted = 0),
              coalesce(sum(amount) FILTER (is_way4_posted = 0), 0),
              (SELECT count(*) FROM txn_duplicate_rrns WHERE checked_column = 'rrn_auth'),
              (SELECT count(*) FROM txn_duplicate_rrns WHERE checked_column = 'rrn_capt'),
              (SELECT count(*) FROM txn_duplicate_posted_refs)] AS figures
      FROM txn_clean)
