SELECT table_name, column_name, count(row_id) AS row_count,
       count(row_id) - count(cell) AS null_count, count(cell) FILTER (bare = '') AS blank_count,
       count(*) FILTER (bare <> '' AND bare <> cell) AS padded_count,
       count(DISTINCT nullif(bare, '')) AS distinct_count,
       coalesce(max(length(cell)), 0)::INT AS max_length
FROM (SELECT *, trimmed(cell) AS bare FROM raw_cells)
GROUP BY table_name, column_name
