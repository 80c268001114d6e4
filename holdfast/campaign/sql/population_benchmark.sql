-- uses: retainable_customers
WITH segments AS (
    SELECT *
    FROM (
        SELECT
            segment,
            count(*) AS customers,
            count(*) / sum(count(*)) OVER () AS customer_share,
            count(*) FILTER (dominant_tier = 'HIGH') AS high_customers,
            count(*) FILTER (dominant_tier = 'MEDIUM') AS medium_customers,
            count(*) FILTER (dominant_tier = 'LOW') AS low_customers,
            avg(closed_evaluations) AS avg_closed_evaluations,
            avg(conversion_rate) AS avg_conversion_rate
        FROM retainable_customers GROUP BY segment
    ) JOIN (
        SELECT
            segment,
            avg(converted::INT) FILTER (NOT holdout) AS treated_conversion_rate,
            avg(converted::INT) FILTER (holdout) AS holdout_conversion_rate,
            treated_conversion_rate - holdout_conversion_rate AS holdout_lift
        FROM action_evaluations
        JOIN (SELECT customer_unique_id, segment FROM retainable_customers) USING (customer_unique_id)
        WHERE closed_evaluation GROUP BY segment
    ) USING (segment)
)
SELECT
    *,
    CASE WHEN EXISTS (
        SELECT 1 FROM segments
        WHERE segment = 'retainable' AND customer_share >= 0.2 AND holdout_lift > 0
            AND holdout_lift > coalesce((SELECT holdout_lift FROM segments WHERE segment <> 'retainable'), 0)
    ) THEN 'support_population_redesign_candidate' ELSE 'defer_v4_keep_v2c' END AS decision
FROM segments
