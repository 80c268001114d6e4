-- uses: version_percentiles
WITH deciles AS (
    SELECT version_name, list_sort(list(DISTINCT percentile)) AS edges
    FROM version_percentiles WHERE pct % 10 = 0 GROUP BY 1
), binned AS (
    SELECT *, greatest(1, len([edge FOR edge IN edges IF edge < score]))::INT AS bin
    FROM labelled_scores JOIN deciles USING (version_name)
)
SELECT
    version_name,
    bin,
    edges[bin] AS bin_low,
    coalesce(edges[bin + 1], edges[bin]) AS bin_high,
    count(*) AS rows_n,
    avg(score) AS avg_predicted_probability,
    avg(y) AS observed_churn_rate,
    abs(avg(score) - avg(y)) AS calibration_gap
FROM binned
GROUP BY version_name, bin, edges
