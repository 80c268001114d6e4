-- For each compared snapshot, its contactable rows and a copy of the baseline's rows.
WITH scored AS (
    SELECT *, snapshot_date = min(snapshot_date) OVER () AS in_baseline
    FROM score_feed WHERE churn_probability BETWEEN 0 AND 1
), contactable AS (
    SELECT * FROM scored WHERE send_action_flag AND NOT in_baseline
)
SELECT * FROM contactable
UNION ALL
SELECT scored.* REPLACE (compared AS snapshot_date)
FROM scored, (SELECT DISTINCT snapshot_date AS compared FROM contactable)
WHERE in_baseline
