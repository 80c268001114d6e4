-- The split that each snapshot belongs to.
-- uses: churn_labels
SELECT
    snapshot_date,
    coalesce(['test', 'test', 'validation', 'validation'][row_number() OVER (ORDER BY snapshot_date DESC)],
        'train') AS split
FROM (SELECT DISTINCT snapshot_date FROM churn_labels)
