-- uses: churn_labels
SELECT
    snapshot_date,
    count(*) AS customers_n,
    sum(churn_label)::BIGINT AS churned_n,
    avg(churn_label) AS churn_rate,
    avg(recency_days) AS avg_recency_days,
    avg(adaptive_horizon_days) AS avg_adaptive_horizon_days
FROM churn_labels
GROUP BY snapshot_date
