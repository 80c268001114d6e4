-- uses: usable_actions
SELECT
    risk_tier,
    a.channel,
    count(DISTINCT a.id) AS dispatched,
    count(DISTINCT a.id) FILTER (lower(event_type) = 'delivered') AS delivered,
    count(DISTINCT a.id) FILTER (lower(event_type) = 'opened') AS opened,
    count(DISTINCT a.id) FILTER (lower(event_type) = 'clicked') AS clicked,
    count(DISTINCT a.id) FILTER (coupon_redeemed) AS coupon_redemptions,
    count(DISTINCT a.id) FILTER (lower(event_type) IN ('converted', 'purchase', 'coupon_used')
        AND event_ts BETWEEN executed_at AND window_end) AS conversions,
    delivered / dispatched AS delivery_rate,
    opened / dispatched AS open_rate,
    clicked / dispatched AS click_rate,
    conversions / dispatched AS conversion_rate
FROM usable_actions a LEFT JOIN retention_events e ON e.action_id = a.id
WHERE execution_status = 'sent' AND NOT holdout
GROUP BY risk_tier, a.channel
