-- uses: multiple_comparisons
SELECT
    experiment_id,
    count(*)::INT AS variants_n,
    count(p_rank)::INT AS testable_n,
    coalesce(list(arm ORDER BY arm) FILTER (holm_significant AND conversion_lift > 0), []) AS winning_arms,
    CASE
        WHEN len(winning_arms) = 1 THEN 'single_arm_recommended'
        WHEN len(winning_arms) > 1 THEN 'multiple_arms_portfolio_candidates'
        WHEN bool_or((holm_significant AND conversion_lift < 0) OR verdict = 'not_recommended_guardrail')
            THEN 'no_arm_recommended'
        ELSE 'inconclusive'
    END AS multi_verdict
FROM ab_test_verdicts LEFT JOIN multiple_comparisons USING (experiment_id, arm)
GROUP BY experiment_id
