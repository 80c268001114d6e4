-- uses: latest_predictions, opt_out_upsert
WITH queue AS (
    SELECT
        *,
        [c FOR c IN ['email', if(risk_tier = 'LOW', 'in_app', 'push')]
            IF NOT list_has_any(coalesce(blocked, []), [c, 'all'])] AS allowed_channels,
        len(allowed_channels) > 0 AS reachable
    FROM latest_predictions
    LEFT JOIN (SELECT customer_unique_id, list(channel) AS blocked FROM opt_out_upsert WHERE active GROUP BY 1)
        USING (customer_unique_id)
    WHERE send_action_flag
)
SELECT
    customer_unique_id, risk_tier, allowed_channels,
    CASE WHEN reachable THEN row_number()
        OVER (PARTITION BY risk_tier, reachable ORDER BY churn_probability DESC, feed_row_id) END AS queue_rank,
    CASE
        WHEN NOT reachable THEN 'opted_out'
        WHEN queue_rank > CASE risk_tier WHEN 'HIGH' THEN 600 WHEN 'MEDIUM' THEN 1200 ELSE 2000 END
            THEN 'over_daily_cap'
        ELSE 'send'
    END AS outcome
FROM queue
