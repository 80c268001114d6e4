-- uses: proposal_approvals, ab_test_verdicts
WITH launches AS (
    SELECT
        trim(j ->> 'proposal_id') AS proposal_id,
        nullif(trim(j ->> 'experiment_id'), '') AS experiment_id,
        trim(j ->> 'launched_by') AS launched_by,
        received_at AS launch_ts,
        request_id
    FROM request_objects WHERE endpoint = 'test_launch'
)
SELECT
    proposal_id, experiment_id, launched_by, launch_ts,
    a.conversion_rate AS control_conversion_rate,
    b.conversion_rate AS variant_conversion_rate,
    a.opt_out_rate AS control_opt_out_rate,
    b.opt_out_rate AS variant_opt_out_rate,
    conversion_lift, p_value, guardrail_breach, verdict
FROM launches
JOIN proposal_approvals USING (proposal_id)
JOIN ab_test_verdicts USING (experiment_id)
JOIN arm_pairs USING (experiment_id, arm)
WHERE launched_by <> '' AND decision_status = 'approved' AND decision_ts <= launch_ts AND arm = 'variant_1'
QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY launch_ts, request_id) = 1
