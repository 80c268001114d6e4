-- The first usable prediction of each customer and snapshot.
SELECT * REPLACE (upper(risk_tier) AS risk_tier)
FROM score_feed
WHERE churn_probability BETWEEN 0 AND 1 AND upper(risk_tier) IN ('HIGH', 'MEDIUM', 'LOW')
QUALIFY row_number() OVER (PARTITION BY customer_unique_id, snapshot_date ORDER BY feed_row_id) = 1
