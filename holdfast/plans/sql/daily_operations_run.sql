-- uses: push_event_ingest, conversion_detection
WITH merged AS (
    SELECT customer_unique_id, event_type, event_ts FROM retention_events
    UNION ALL SELECT customer_unique_id, event_type, event_ts FROM push_event_ingest
    UNION ALL SELECT customer_unique_id, 'converted', event_ts FROM conversion_detection
), evaluated AS (
    SELECT
        *,
        window_end <= TIMESTAMP '2026-05-30' AS closed,
        EXISTS (
            SELECT 1 FROM merged e
            WHERE e.customer_unique_id = a.customer_unique_id
                AND lower(event_type) IN ('converted', 'purchase', 'coupon_used')
                AND event_ts BETWEEN executed_at AND window_end
        ) AS converted
    FROM usable_actions a
)
SELECT
    risk_tier, window_days, holdout,
    count(*) AS actions_n,
    count(*) FILTER (closed) AS closed_evaluations,
    count(*) FILTER (closed AND converted) AS conversions,
    conversions / nullif(closed_evaluations, 0) AS conversion_rate
FROM evaluated
GROUP BY risk_tier, window_days, holdout
