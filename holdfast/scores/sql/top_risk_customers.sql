-- uses: latest_predictions
SELECT
    risk_tier,
    (row_number() OVER (PARTITION BY risk_tier ORDER BY churn_probability DESC, customer_unique_id))::INT
        AS queue_rank,
    customer_unique_id, snapshot_date, churn_probability, top_feature
FROM latest_predictions
WHERE send_action_flag
QUALIFY queue_rank <= 10
