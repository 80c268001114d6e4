SELECT
    customer_unique_id,
    channel,
    if(channel = 'all', 'all', 'channel') AS scope,
    first(lower(event_type) ORDER BY event_ts DESC, id DESC) = 'opt_out' AS active,
    min(event_ts) AS created_at,
    max(event_ts) AS updated_at
FROM retention_events
WHERE lower(event_type) IN ('opt_out', 'opt_in')
GROUP BY customer_unique_id, channel
