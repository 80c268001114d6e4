-- uses: proposed_entries, request_objects
WITH decisions AS (
    SELECT
        nullif(trim(j ->> 'proposal_id'), '') AS proposal_id,
        lower(trim(j ->> 'decision_status')) AS status,
        trim(j ->> 'decision_reason') AS decision_reason,
        trim(j ->> 'decided_by') AS decided_by,
        received_at AS decision_ts
    FROM request_objects
    WHERE endpoint = 'proposal_decision' AND status IN ('approved', 'rejected', 'postponed')
        AND decision_reason <> '' AND decided_by <> ''
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY received_at, request_id) = 1
)
SELECT
    proposal_id, intervention_id, priority_score, coalesce(status, 'pending') AS decision_status,
    decision_reason, decided_by, decision_ts
FROM proposed_entries LEFT JOIN decisions USING (proposal_id)
