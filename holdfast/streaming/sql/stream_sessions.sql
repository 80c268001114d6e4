WITH engaged AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY customer_unique_id ORDER BY event_ts, id)
            + INTERVAL 30 MINUTE AS after_break
    FROM retention_events WHERE lower(event_type) IN ('opened', 'clicked')
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY customer_unique_id ORDER BY event_ts, id) AS n
    FROM engaged
)
SELECT
    customer_unique_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS events_n,
    count(*) FILTER (lower(event_type) = 'clicked') AS clicks_n
FROM numbered
GROUP BY customer_unique_id, n
