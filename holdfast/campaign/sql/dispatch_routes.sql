-- The daily dispatch without its coupon codes.
-- uses: latest_predictions
WITH judged AS (
    SELECT
        *,
        CASE WHEN risk_tier = 'LOW' THEN 'low_tier_dispatch_deferred_td12'
            WHEN customer_unique_id IN (
                SELECT customer_unique_id FROM retention_actions WHERE run_date_tag = '20260530')
            THEN 'already_logged' END AS reason_code
    FROM latest_predictions WHERE send_action_flag AND top_feature IS NOT NULL
)
SELECT
    customer_unique_id, churn_probability, risk_tier,
    if(reason_code IS NULL, 'send', 'skipped') AS route,
    reason_code,
    if(reason_code IS NULL, 'email_push', NULL) AS channel,
    if(reason_code IS NULL, 20, NULL) AS discount_pct
FROM judged
