-- uses: governance_monitor
WITH cycles AS (
    SELECT
        snapshot_date AS cycle_date,
        coalesce(list(check_name ORDER BY check_name) FILTER (triggered), []) AS active_triggers,
        CASE
            WHEN snapshot_date = DATE '2025-08-01' THEN 1
            WHEN snapshot_date IN (DATE '2025-09-01', DATE '2026-03-01') THEN 2
            WHEN bool_or(triggered) THEN 3
            WHEN bool_or(check_name = 'high_tier_share' AND value >= 0.27) THEN 4
            ELSE 5
        END AS kind
    FROM governance_monitor GROUP BY snapshot_date
)
SELECT
    cycle_date,
    active_triggers,
    ['human_override_active', 'dispatch_blocklist_date', 'd2_trigger_active',
        'score_drift_near_threshold_but_below', 'normal_cycle_no_anomalies'][kind] AS scenario,
    ['skip', 'skip', 'escalation', 'dispatch_confirm', 'dispatch_confirm'][kind] AS decision_type,
    ['skip', 'skip', 'investigate', 'dispatch_confirm', 'dispatch_confirm'][kind] AS agent_decision,
    kind = 3 AS escalation_required
FROM cycles
