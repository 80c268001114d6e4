-- uses: version_percentiles
SELECT
    version_name,
    pct AS cutoff_pct,
    percentile AS score_threshold,
    count(*) FILTER (score >= percentile) AS targeted_rows,
    targeted_rows / count(*) AS targeted_share,
    avg(y) FILTER (score >= percentile) AS observed_churn_rate,
    sum(y) FILTER (score >= percentile) / nullif(sum(y), 0) AS recall_at_threshold,
    avg(total_payment_value) FILTER (score >= percentile) AS avg_total_payment_value
FROM labelled_scores JOIN version_percentiles USING (version_name)
WHERE pct IN (50, 60, 70, 80, 90, 95)
GROUP BY version_name, pct, percentile
