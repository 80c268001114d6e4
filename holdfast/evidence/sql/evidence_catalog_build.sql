SELECT
    entry_no, entry_id, intervention_id,
    CASE source_level WHEN 'D' THEN 'low' WHEN 'C' THEN 'medium' ELSE 'high' END AS confidence_ceiling,
    CASE
        WHEN source_level = 'D' OR peer_review_status = 'none'
            OR study_design NOT IN ('rct', 'quasi_experimental', 'observational') THEN 'low'
        WHEN source_level = 'C' OR peer_review_status = 'preprint' OR study_design <> 'rct' THEN 'medium'
        ELSE 'high'
    END AS confidence_score,
    len([element FOR element IN [actionable_elements.copy, actionable_elements.channel,
        actionable_elements.timing, actionable_elements.incentive] IF element <> ''])::INT
        AS populated_elements,
    ['low', 'low', 'medium', 'medium', 'high'][populated_elements + 1] AS actionability_score
FROM evidence_entries
WHERE source_level IN ('A', 'B', 'C', 'D') AND actionable_elements IS NOT NULL
    AND (entry_id || ref_id || intervention_id || source_name || peer_review_status || study_design
        || quote_or_anchor) IS NOT NULL
