-- uses: retention_payload_build
WITH cuts AS (
    SELECT 'risk_mix' AS section, risk_tier AS tier, 'all' AS detail, '' AS parent, *
    FROM retention_payload_build
    UNION ALL
    SELECT 'operational_mix',
        CASE WHEN churn_probability >= 0.75 THEN 'HIGH' WHEN churn_probability >= 0.45 THEN 'MEDIUM'
            ELSE 'LOW' END,
        'all', '', *
    FROM retention_payload_build
    UNION ALL
    SELECT 'driver_mix', risk_tier, top_driver_group, risk_tier, *
    FROM retention_payload_build WHERE top_driver_group <> 'unassigned_sample_gap'
    UNION ALL
    SELECT 'action_mix', risk_tier, recommended_offer_type, risk_tier, * FROM retention_payload_build
)
SELECT
    section,
    tier AS risk_tier,
    detail,
    count(*) AS rows_n,
    count(DISTINCT customer_unique_id) AS customers_n,
    count(*) / sum(count(*)) OVER (PARTITION BY section, parent) AS share,
    avg(churn_probability) AS avg_probability,
    avg(observed_target) FILTER (observed_target IN (0, 1)) AS observed_churn,
    avg(recommended_discount_pct) AS avg_discount_pct,
    count(*) FILTER (send_action_flag) AS send_rows,
    count(*) FILTER (control_group_flag) AS control_rows,
    count(*) FILTER (vip_human_touch_flag) AS vip_rows,
    count(*) FILTER (primary_channels LIKE '%push%') AS push_rows
FROM cuts
GROUP BY section, tier, detail, parent
