-- uses: feature_values, snapshot_splits
WITH states AS (
    SELECT DISTINCT customer_state AS known
    FROM churn_feature_matrix JOIN snapshot_splits USING (snapshot_date)
    WHERE split = 'train' AND customer_state IS NOT NULL
), raw AS (
    SELECT snapshot_date, feature, v FROM feature_values
    UNION ALL
    SELECT snapshot_date, 'customer_state_' || known, (customer_state IS NOT DISTINCT FROM known)::INT
    FROM churn_feature_matrix, states
)
SELECT
    feature,
    median(v) FILTER (split = 'train') AS train_median,
    avg(v) FILTER (split = 'train') AS train_mean,
    stddev_pop(v) FILTER (split = 'train') AS train_std,
    (avg(v) FILTER (split = 'validation') - train_mean) / if(train_std = 0, 1, train_std)
        AS validation_mean_z,
    (avg(v) FILTER (split = 'test') - train_mean) / if(train_std = 0, 1, train_std) AS test_mean_z
FROM raw JOIN snapshot_splits USING (snapshot_date)
GROUP BY feature
