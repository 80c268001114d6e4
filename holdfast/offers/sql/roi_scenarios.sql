-- uses: retention_payload_build
WITH scenarios (scenario, high, medium, low) AS (
    VALUES ('conservative', 0.04, 0.025, 0.008), ('base', 0.07, 0.045, 0.015), ('upside', 0.10, 0.06, 0.02)
), priced AS (
    SELECT
        *,
        send_action_flag::INT AS sent,
        (CASE risk_tier WHEN 'HIGH' THEN high WHEN 'MEDIUM' THEN medium ELSE low END)::DOUBLE AS rate,
        CASE ltv_segment WHEN 'ENTRY' THEN 45 WHEN 'GROWTH' THEN 70 WHEN 'VIP' THEN 110 ELSE 60 END AS margin
    FROM retention_payload_build, scenarios
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM retention_payload_build)
)
SELECT
    scenario,
    coalesce(risk_tier, 'ALL') AS risk_tier,
    count(*) FILTER (send_action_flag) AS send_rows,
    count(*) FILTER (control_group_flag) AS control_rows,
    sum(sent * rate) AS expected_saved_customers,
    sum(sent * rate * margin) AS incremental_margin,
    sum(sent * (0.08 + 0.35 * margin * recommended_discount_pct / 100)) AS campaign_cost,
    incremental_margin - campaign_cost AS net_value,
    net_value / nullif(campaign_cost, 0) AS roi_ratio
FROM priced
GROUP BY scenario, ROLLUP (priced.risk_tier)
