WITH kept AS (
    SELECT * FROM score_feed WHERE churn_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id, snapshot_date ORDER BY feed_row_id) = 1
), cutoffs AS (
    -- A score reaches a percentile exactly if it reaches the first score at or above that position.
    SELECT
        snapshot_date,
        list(churn_probability ORDER BY churn_probability)[((count(*) - 1) * 4 + 4) // 5 + 1] AS high_from,
        list(churn_probability ORDER BY churn_probability)[count(*) // 2 + 1] AS medium_from,
        quantile_cont(total_payment_value, 0.75) AS vip_from
    FROM kept GROUP BY snapshot_date
), tiered AS (
    SELECT
        customer_unique_id, snapshot_date, churn_probability,
        CASE WHEN churn_probability >= high_from THEN 'HIGH'
            WHEN churn_probability >= medium_from THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
        churn_probability >= high_from AND coalesce(coalesce(total_payment_value, 0) >= vip_from, false)
            AS vip_human_touch_flag
    FROM kept JOIN cutoffs USING (snapshot_date)
)
SELECT
    *,
    CASE WHEN vip_human_touch_flag THEN 30 WHEN risk_tier = 'HIGH' THEN 25
        WHEN risk_tier = 'MEDIUM' THEN 12 ELSE 0 END AS recommended_discount_pct,
    risk_tier <> 'LOW' AS free_shipping_flag,
    CASE risk_tier WHEN 'HIGH' THEN 'immediate' WHEN 'MEDIUM' THEN 'scheduled' ELSE 'light_touch' END
        AS priority_level
FROM tiered
