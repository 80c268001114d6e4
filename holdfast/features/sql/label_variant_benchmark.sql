-- uses: variant_labels
SELECT
    variant_name,
    count(churn_label) AS eligible_rows,
    count(DISTINCT customer_unique_id) AS eligible_customers,
    count(DISTINCT snapshot_date) AS snapshot_count,
    avg(churn_label) AS label_prevalence,
    avg(adaptive_horizon_days) AS avg_horizon_days
FROM unnest(['V2A', 'V2B', 'V2C', 'V2D']) AS names (variant_name)
LEFT JOIN variant_labels USING (variant_name)
GROUP BY variant_name
