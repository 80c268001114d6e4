-- uses: snapshot_splits
SELECT
    split,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot,
    count(DISTINCT snapshot_date) AS snapshots_n,
    count(*) AS rows_n,
    sum(churn_label)::BIGINT AS positive_rows,
    positive_rows / rows_n AS target_rate,
    (rows_n - positive_rows) / greatest(positive_rows, 1) AS positive_weight
FROM churn_labels JOIN snapshot_splits USING (snapshot_date)
GROUP BY split
