-- uses: usable_actions, purchases
WITH matched AS (
    SELECT
        customer_unique_id, run_date_tag, order_id, channel, risk_tier, holdout,
        coalesce(coupon_code, '') AS coupon_code,
        tier_days AS conversion_window_days,
        ts AS event_ts
    FROM usable_actions JOIN purchases USING (customer_unique_id)
    WHERE ts BETWEEN executed_at AND executed_at + to_days(tier_days)
    QUALIFY row_number()
        OVER (PARTITION BY customer_unique_id, run_date_tag, order_id ORDER BY executed_at, id) = 1
)
SELECT *, (SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = m.order_id) AS order_value
FROM matched m
ANTI JOIN (SELECT * FROM retention_events WHERE event_type = 'converted')
    USING (customer_unique_id, run_date_tag, channel, order_id)
