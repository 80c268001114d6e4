-- uses: labelled_scores
WITH ranked AS (
    SELECT
        *,
        count(*) OVER batch AS n,
        row_number() OVER (batch ORDER BY score DESC, feed_row_id) AS place,
        avg(y) OVER (batch ORDER BY score DESC) AS precision_here
    FROM labelled_scores
    WINDOW batch AS (PARTITION BY version_name, snapshot_date)
)
SELECT
    version_name,
    snapshot_date,
    count(*) AS rows_n,
    avg(y) AS observed_churn_rate,
    avg(score) AS avg_score,
    avg(y) FILTER (place <= ceil(n / 10)) AS precision_at_top_10pct,
    avg(precision_here) FILTER (y = 1) AS average_precision
FROM ranked
GROUP BY version_name, snapshot_date
