WITH delays AS (
    SELECT report_group, (exported_at::DATE - transaction_date::DATE)::INT AS days_late,
           count(*) AS row_count, sum(amount)::DECIMAL(30, 4) AS total_amount
    FROM ledger_with_arrivals
    GROUP BY 1, 2)
SELECT *, (SELECT sum(row_count)::BIGINT FROM delays sooner
           WHERE sooner.report_group = d.report_group
             AND sooner.days_late <= d.days_late) AS rows_so_far
FROM delays d
