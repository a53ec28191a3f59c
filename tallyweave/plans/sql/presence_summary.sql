SELECT 'totals' AS block, * FROM source_totals
UNION ALL BY NAME
SELECT 'pairs' AS block, * FROM pairwise_summary
