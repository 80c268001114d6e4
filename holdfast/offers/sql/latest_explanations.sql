-- uses: latest_predictions, driver_offers
SELECT
    customer_unique_id, snapshot_date, churn_probability, risk_tier, top_feature, top_driver_group,
    recommended_offer_type, ltv_segment, vip_human_touch_flag, recommended_discount_pct,
    risk_tier <> 'LOW' AS free_shipping_flag,
    CASE risk_tier WHEN 'HIGH' THEN 'immediate' WHEN 'MEDIUM' THEN 'scheduled' ELSE 'light_touch' END
        AS priority_level
FROM latest_predictions JOIN driver_offers USING (customer_unique_id, snapshot_date, risk_tier)
