-- uses: decision_log_reconcile
SELECT
    count(*) AS total_cycles,
    count(*) FILTER (cycle_state LIKE '%divergence') AS divergence_cycles,
    count(*) FILTER (cycle_state = 'critical_divergence') AS critical_cycles,
    greatest(0, 14 - total_cycles) AS remaining_cycles,
    least(total_cycles / 14, 1) AS progress,
    CASE WHEN critical_cycles > 0 THEN 'critical_divergence_open'
        WHEN total_cycles >= 14 THEN 'gate_reached_pending_review'
        ELSE 'accumulating_shadow_days' END AS gate_state,
    CASE WHEN total_cycles = 0 THEN 'not_ready' WHEN divergence_cycles > 0 THEN 'mixed_or_divergent'
        WHEN total_cycles < 14 THEN 'partial_routine_alignment'
        ELSE 'ready_for_gate_review' END AS quality_state,
    max(cycle_date) AS latest_cycle_date,
    (DATE '2026-05-31' - latest_cycle_date)::INT AS gap_days,
    coalesce(gap_days > 1, false) AS stale
FROM decision_log_reconcile
