-- uses: ab_significance
SELECT
    experiment_id,
    arm,
    b.conversion_rate - a.conversion_rate AS conversion_lift,
    p_value,
    power_achieved,
    guarded.opt_out_rate > 0.02 AS guardrail_breach,
    guarded.opt_out_ci_low AS guardrail_ci_low,
    guarded.opt_out_ci_high AS guardrail_ci_high,
    CASE
        WHEN guardrail_breach AND min_cell >= 5 AND guarded.users_n >= 250 THEN 'not_recommended_guardrail'
        WHEN guardrail_breach OR min_cell < 5 THEN 'insufficient_sample'
        WHEN p_value < 0.05 THEN if(conversion_lift > 0, 'B_wins', 'A_wins')
        ELSE 'no_significant_difference'
    END AS verdict
FROM (SELECT *, if(b.opt_out_rate > a.opt_out_rate, b, a) AS guarded FROM arm_pairs)
JOIN ab_significance USING (experiment_id, arm)
