-- uses: rfm_bands
WITH spent AS (
    SELECT customer_unique_id, sum(order_value) AS total_value
    FROM purchases JOIN order_values USING (order_id) GROUP BY 1
), grid AS (
    SELECT *
    FROM unnest(['Most recent', 'Recent', 'Stale', 'Most stale']) AS r (recency_band),
        unnest(['Low frequency', 'Mid-low frequency', 'Mid-high frequency', 'High frequency'])
            AS f (frequency_band)
)
SELECT
    recency_band,
    frequency_band,
    count(customer_unique_id) AS customers_n,
    avg(churn_90d_flag) AS churn_rate,
    avg(total_value) AS avg_monetary_value
FROM grid
LEFT JOIN (rfm_bands JOIN spent USING (customer_unique_id)) USING (recency_band, frequency_band)
GROUP BY ALL
