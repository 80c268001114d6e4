-- uses: experiment_launch_status
SELECT
    proposal_id,
    p.intervention_id,
    actionable_elements.copy AS copy_hypothesis,
    actionable_elements.channel AS channel_hypothesis,
    actionable_elements.timing AS timing_hypothesis,
    actionable_elements.incentive AS incentive_hypothesis,
    if(launch_ts IS NULL, 'not_started', 'completed') AS ab_test_status,
    experiment_id,
    verdict AS latest_verdict
FROM proposal_approvals p
JOIN proposed_entries USING (proposal_id)
JOIN evidence_entries USING (entry_no)
LEFT JOIN experiment_launch_status USING (proposal_id)
WHERE decision_status = 'approved'
