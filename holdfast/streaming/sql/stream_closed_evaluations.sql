-- uses: usable_actions
SELECT
    a.id AS action_id, risk_tier, holdout, window_end,
    count(e.id) > 0 AS converted,
    min(event_ts) AS first_conversion_ts
FROM usable_actions a
LEFT JOIN (SELECT * FROM retention_events WHERE lower(event_type) IN ('converted', 'purchase', 'coupon_used')) e
    ON e.customer_unique_id = a.customer_unique_id AND event_ts BETWEEN executed_at AND window_end
WHERE window_end <= (SELECT max(event_ts) FROM retention_events)
GROUP BY a.id, risk_tier, holdout, window_end
