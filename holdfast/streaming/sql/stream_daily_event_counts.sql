SELECT
    event_ts::DATE AS event_date,
    channel,
    lower(event_type) AS event_type,
    count(*) AS events_n,
    count(*) FILTER (coupon_redeemed) AS redemptions,
    coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS order_value_total,
    max(event_ts) AS last_event_ts
FROM retention_events
GROUP BY 1, 2, 3
