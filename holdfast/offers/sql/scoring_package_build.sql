-- uses: latest_predictions, driver_offers
WITH batch AS (
    SELECT snapshot_date, quantile_cont(churn_probability, 0.8) AS p80, median(churn_probability) AS p50
    FROM latest_predictions GROUP BY snapshot_date
), rules (risk_tier, base_discount_pct, vip_discount_pct, free_shipping, priority_level) AS (
    VALUES ('HIGH', 25, 30, true, 'immediate'), ('MEDIUM', 12, 12, true, 'scheduled'),
        ('LOW', 0, 0, false, 'light_touch')
), dominant AS (
    SELECT risk_tier, top_driver_group, recommended_offer_type
    FROM driver_offers JOIN batch USING (snapshot_date)
    GROUP BY risk_tier, top_driver_group, recommended_offer_type
    QUALIFY row_number() OVER (PARTITION BY risk_tier ORDER BY count(*) DESC, top_driver_group) = 1
)
SELECT
    risk_tier,
    snapshot_date,
    CASE risk_tier WHEN 'HIGH' THEN p80 WHEN 'MEDIUM' THEN p50 ELSE 0 END AS min_score,
    base_discount_pct, vip_discount_pct, free_shipping, priority_level,
    top_driver_group AS dominant_driver_group,
    recommended_offer_type AS dominant_offer_type
FROM batch, rules LEFT JOIN dominant USING (risk_tier)
