WITH arrivals (feed, exported_at) AS (
    SELECT 'gl', exported_at FROM gl_raw
    UNION ALL SELECT 'checkout', exported_at FROM checkout_raw
    UNION ALL SELECT 'txn', exported_at FROM txn_raw
    UNION ALL SELECT 'cms', exported_at FROM cms_raw),
days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY feed ORDER BY day) AS gap
    FROM (SELECT feed, exported_at::DATE AS day, count(*) AS row_count FROM arrivals GROUP BY 1, 2))
SELECT feed, day::VARCHAR AS export_date, row_count,
       median(row_count) OVER (PARTITION BY feed, dayofweek(day)) AS usual_rows,
       greatest(floor(gap / median(gap) OVER (PARTITION BY feed)) - 1, 0)::BIGINT AS missed_before,
       if(day < max(day) OVER (PARTITION BY feed), 0,
          greatest(floor((max(day) OVER () - day) / median(gap) OVER (PARTITION BY feed)), 0))::BIGINT
           AS missed_after,
       2 * row_count < usual_rows AS is_short
FROM days
