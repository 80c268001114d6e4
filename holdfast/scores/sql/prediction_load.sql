-- uses: score_feed_validation
SELECT
    customer_unique_id,
    try_strptime(snapshot_key, '%Y%m%d')::DATE AS run_date,
    snapshot_date AS scored_date,
    churn_probability, risk_tier, total_payment_value, send_action_flag, version_name, run_date_tag
FROM score_feed JOIN score_feed_validation USING (run_date_tag)
WHERE content_ok
QUALIFY row_number()
    OVER (PARTITION BY customer_unique_id, snapshot_key ORDER BY run_date_tag, feed_row_id) = 1
