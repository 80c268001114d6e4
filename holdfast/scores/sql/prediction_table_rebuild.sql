SELECT
    customer_unique_id, snapshot_date AS run_date, snapshot_key, churn_probability, risk_tier,
    send_action_flag, run_date_tag, version_name AS model_version
FROM score_feed
WHERE churn_probability IS NOT NULL AND risk_tier IS NOT NULL AND send_action_flag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_unique_id, snapshot_date ORDER BY feed_row_id) = 1
