-- uses: experiment_launch_status
SELECT
    proposal_id, 'decision' AS event, decision_ts AS event_ts, decided_by AS actor,
    decision_status AS outcome, decision_reason AS note
FROM proposal_approvals WHERE decision_status <> 'pending'
UNION ALL
SELECT proposal_id, 'launch', launch_ts, launched_by, verdict, experiment_id FROM experiment_launch_status
