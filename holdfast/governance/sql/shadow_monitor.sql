-- uses: decision_log_reconcile
SELECT
    CASE WHEN cycle_date IS NOT NULL THEN 'cycle' WHEN decision_type IS NOT NULL THEN 'decision_type'
        ELSE 'total' END AS section,
    coalesce(cycle_date::VARCHAR, decision_type, 'all') AS label,
    count(*) AS records_n,
    count(*) / (SELECT count(*) FROM decision_log_reconcile) AS share,
    count(*) FILTER (cycle_state = 'match') AS match_n,
    count(*) FILTER (cycle_state = 'divergence') AS divergence_n,
    count(*) FILTER (cycle_state = 'critical_divergence') AS critical_divergence_n,
    count(*) FILTER (cycle_state = 'pending') AS pending_n,
    match_n / nullif(records_n - pending_n, 0) AS match_rate
FROM decision_log_reconcile
GROUP BY GROUPING SETS ((cycle_date), (decision_type), ())
HAVING count(*) > 0
