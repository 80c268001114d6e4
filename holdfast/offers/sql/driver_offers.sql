-- uses: standing_predictions
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (batch ORDER BY coalesce(total_payment_value, 0), feed_row_id) AS r,
        count(*) OVER batch AS n
    FROM standing_predictions WHERE top_feature IS NOT NULL
    WINDOW batch AS (PARTITION BY snapshot_date)
)
SELECT
    customer_unique_id, snapshot_date, risk_tier,
    CASE
        WHEN regexp_matches(lower(top_feature), 'recency|active_last') THEN 'recency'
        WHEN regexp_matches(lower(top_feature), 'late_delivery|review') THEN 'logistics'
        WHEN regexp_matches(lower(top_feature), 'frequency|orders_|mean_gap') THEN 'frequency'
        WHEN regexp_matches(lower(top_feature), 'revenue|payment|monetary|value') THEN 'monetary'
        WHEN regexp_matches(lower(top_feature), 'category|product') THEN 'category'
        ELSE 'other'
    END AS top_driver_group,
    CASE top_driver_group
        WHEN 'recency' THEN 'reactivation_urgency'
        WHEN 'frequency' THEN 'repeat_purchase_nurturing'
        WHEN 'logistics' THEN 'logistics_apology_priority_shipping'
        WHEN 'category' THEN 'category_specific_winback'
        ELSE 'value_bundle_offer'
    END AS recommended_offer_type,
    ['ENTRY', 'CORE', 'GROWTH', 'VIP'][greatest(1, ceil(4 * (r - 1) / greatest(n - 1, 1)))::INT]
        AS ltv_segment,
    risk_tier = 'HIGH' AND ltv_segment = 'VIP' AS vip_human_touch_flag,
    CASE WHEN vip_human_touch_flag THEN 30 WHEN risk_tier = 'HIGH' THEN 25
        WHEN risk_tier = 'MEDIUM' THEN 12 ELSE 0 END AS recommended_discount_pct
FROM ranked
