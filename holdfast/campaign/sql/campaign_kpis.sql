-- uses: action_evaluations
SELECT
    risk_tier, window_days, holdout,
    count(*) AS actions_n,
    count(*) FILTER (closed_evaluation) AS closed_evaluations,
    count(*) FILTER (closed_evaluation AND converted) AS conversions,
    conversions / nullif(closed_evaluations, 0) AS conversion_rate
FROM action_evaluations
GROUP BY risk_tier, window_days, holdout
