-- The catalog entries that become proposals.
-- uses: evidence_recommendations
SELECT entry_id AS proposal_id, intervention_id, priority_score, entry_no
FROM evidence_recommendations
WHERE readiness = 'approval_gate_eligible' AND intervention_id IN ('INT-01', 'INT-02', 'INT-04')
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY entry_id)
