WITH per_source AS (
    SELECT match_key, min(exported_at) < TIMESTAMP '2025-04-01' AS was_held,
           sum(if(exported_at < TIMESTAMP '2025-04-01', amount, 0)) <> sum(amount) AS differs
    FROM ledger_with_arrivals
    GROUP BY match_key, report_group)
SELECT match_key, count_if(was_held)::INT AS count_before, count(*)::INT AS count_now,
       CASE WHEN count_before < 4 AND count_now = 4 THEN 'resolved'
            WHEN count_before < count_now THEN 'advanced'
            WHEN bool_or(differs) THEN 'amount_changed' END AS change_kind
FROM per_source
GROUP BY match_key
HAVING count_before > 0 AND change_kind IS NOT NULL
