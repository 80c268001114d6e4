-- uses: standing_predictions
SELECT
    version_name,
    risk_tier,
    count(DISTINCT customer_unique_id) AS customers_n,
    count(*) AS rows_n,
    avg(churn_probability) AS avg_churn_probability,
    avg(observed_target) FILTER (observed_target IN (0, 1)) AS observed_churn_rate,
    avg(total_payment_value) AS avg_total_payment_value
FROM standing_predictions
GROUP BY version_name, risk_tier
