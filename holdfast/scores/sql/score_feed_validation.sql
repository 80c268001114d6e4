SELECT
    run_date_tag,
    count(*) AS rows_n,
    rows_n - count(*) FILTER (churn_probability BETWEEN 0 AND 1) AS invalid_scores,
    coalesce(list_sort(list(DISTINCT upper(risk_tier))
        FILTER (upper(risk_tier) NOT IN ('HIGH', 'MEDIUM', 'LOW'))), []) AS unknown_tiers,
    rows_n - count(*) FILTER (regexp_full_match(snapshot_key, '[0-9]{8}')
        AND year(try_strptime(snapshot_key, '%Y%m%d')) > 0) AS bad_snapshot_keys,
    rows_n - count(DISTINCT (customer_unique_id, snapshot_key)) AS duplicate_rows,
    invalid_scores = 0 AND len(unknown_tiers) = 0 AND bad_snapshot_keys = 0 AS content_ok,
    (epoch_us(TIMESTAMP '2026-05-03 12:00:00') - epoch_us(max(written_at))) / 36e8 AS age_hours,
    age_hours > 48 AS stale
FROM score_feed
GROUP BY run_date_tag
