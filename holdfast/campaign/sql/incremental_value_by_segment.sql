-- uses: action_evaluations, rfm_bands
WITH margins (monetary_band, ltv_segment, margin) AS (
    VALUES ('Low value', 'ENTRY', 45), ('Mid-low value', 'CORE', 60), ('Mid-high value', 'GROWTH', 70),
        ('High value', 'VIP', 110)
)
SELECT
    ltv_segment,
    count(DISTINCT customer_unique_id) FILTER (NOT holdout) AS treated_customers,
    avg(converted::INT) FILTER (NOT holdout) AS treated_conversion_rate,
    avg(converted::INT) FILTER (holdout) AS holdout_conversion_rate,
    treated_conversion_rate - holdout_conversion_rate AS holdout_lift,
    (margin * 0.65)::DOUBLE AS net_value_per_conversion,
    holdout_lift * treated_customers * net_value_per_conversion AS incremental_value
FROM action_evaluations JOIN rfm_bands USING (customer_unique_id) JOIN margins USING (monetary_band)
WHERE closed_evaluation
GROUP BY ltv_segment, margin
