-- uses: action_evaluations
WITH closed AS (
    SELECT *, converted::INT AS hit, count(*) OVER (PARTITION BY customer_unique_id, risk_tier) AS in_tier
    FROM action_evaluations WHERE closed_evaluation
), customers AS (
    SELECT
        customer_unique_id,
        count(*) AS closed_evaluations,
        sum(hit) / count(*) AS conversion_rate,
        sum(hit) FILTER (NOT holdout) / count(*) FILTER (NOT holdout) AS treated_conversion_rate,
        sum(hit) FILTER (holdout) / count(*) FILTER (holdout) AS holdout_conversion_rate,
        treated_conversion_rate - holdout_conversion_rate AS holdout_lift,
        first(risk_tier ORDER BY in_tier DESC, risk_tier) AS dominant_tier
    FROM closed GROUP BY customer_unique_id
)
SELECT
    customers.*,
    CASE WHEN closed_evaluations >= 20 AND (treated_conversion_rate > overall OR holdout_lift > 0.01
            OR (dominant_tier IN ('HIGH', 'MEDIUM') AND conversion_rate > overall))
        THEN 'retainable' ELSE 'structural_single_purchase' END AS segment
FROM customers, (SELECT coalesce(sum(hit) / count(*), 0) AS overall FROM closed WHERE NOT holdout)
