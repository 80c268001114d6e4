WITH kept AS (
    SELECT
        *,
        min(run_date_tag) OVER (PARTITION BY snapshot_date) AS first_run,
        max(run_date_tag) OVER (PARTITION BY snapshot_date) AS last_run,
        CASE WHEN churn_probability BETWEEN 0 AND 1 THEN churn_probability END AS score
    FROM score_feed
    QUALIFY row_number()
        OVER (PARTITION BY snapshot_date, run_date_tag, customer_unique_id ORDER BY feed_row_id) = 1
)
SELECT
    snapshot_date,
    first_run,
    last_run,
    count(*) FILTER (a.feed_row_id IS NOT NULL AND b.feed_row_id IS NOT NULL) AS in_both,
    count(*) FILTER (b.feed_row_id IS NULL) AS only_first,
    count(*) FILTER (a.feed_row_id IS NULL) AS only_last,
    only_first + only_last = 0 AS same_keys,
    count(*) FILTER (a.score <> b.score) AS changed_scores,
    max(abs(a.score - b.score)) AS max_abs_diff,
    avg(abs(a.score - b.score)) AS mean_abs_diff
FROM (SELECT * FROM kept WHERE run_date_tag = first_run) a
FULL JOIN (SELECT * FROM kept WHERE run_date_tag = last_run) b
    USING (snapshot_date, first_run, last_run, customer_unique_id)
WHERE first_run <> last_run
GROUP BY snapshot_date, first_run, last_run
