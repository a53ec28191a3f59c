SELECT unnest([1, 2, 3, 4]) AS position,
       unnest(['Matched in All Reports', 'Partial Matches', 'Completely Not Matched',
               'Total Unique References']) AS particulars,
       unnest(figures) AS key_count
FROM (SELECT [count(*) FILTER (available_count = 4), count(*) FILTER (available_count IN (2, 3)),
              count(*) FILTER (available_count = 1), count(*)] AS figures
      FROM match_status)
