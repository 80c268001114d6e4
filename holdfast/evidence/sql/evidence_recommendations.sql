-- uses: evidence_catalog_build
WITH scored AS (
    SELECT
        entry_no, c.entry_id, c.intervention_id,
        100 * coalesce(list_position(['medium', 'high'], confidence_score), 0)
            + 10 * coalesce(list_position(['medium', 'high'], actionability_score), 0)
            + coalesce(list_position(['medium', 'high'], applicability), 0) AS priority_score,
        'tier_' || list_position(['high', 'medium', 'low'], confidence_score) AS recommendation_tier,
        if(confidence_score = 'low', 'evidence_enrichment_only', 'approval_gate_eligible') AS readiness
    FROM evidence_catalog_build c JOIN evidence_entries USING (entry_no)
)
SELECT *, row_number() OVER (ORDER BY priority_score DESC, intervention_id, entry_no) AS priority_rank
FROM scored
