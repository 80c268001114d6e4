-- uses: governance_monitor, decision_log_reconcile
SELECT *
FROM (
    SELECT
        max(snapshot_date) AS governance_date,
        coalesce(list(check_name ORDER BY check_name) FILTER (triggered), []) AS active_triggers,
        len(active_triggers) > 0 AS agent_action_required,
        if(agent_action_required, 'escalation', 'dispatch_confirm') AS recommended_decision_type
    FROM governance_monitor
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM governance_monitor)
), (
    SELECT
        count(*) AS shadow_log_count,
        count(*) FILTER (cycle_state = 'pending') AS pending_human_decision_count
    FROM decision_log_reconcile
), (
    SELECT
        max(campaign_cycle) AS latest_cycle,
        count(*) AS latest_cycle_actions,
        count(*) FILTER (execution_status = 'sent') AS latest_cycle_dispatched,
        count(*) FILTER (holdout) AS latest_cycle_holdouts
    FROM retention_actions
    WHERE campaign_cycle = (SELECT max(campaign_cycle) FROM retention_actions)
)
