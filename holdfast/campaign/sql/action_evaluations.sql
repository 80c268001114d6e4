-- uses: usable_actions
SELECT
    id AS action_id, customer_unique_id, risk_tier, holdout, window_days, window_end,
    window_end <= TIMESTAMP '2026-05-30' AS closed_evaluation,
    EXISTS (
        SELECT 1 FROM retention_events e
        WHERE e.customer_unique_id = a.customer_unique_id
            AND lower(event_type) IN ('converted', 'purchase', 'coupon_used')
            AND event_ts BETWEEN executed_at AND window_end
    ) AS converted
FROM usable_actions a
