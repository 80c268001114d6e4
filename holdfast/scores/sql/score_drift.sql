-- uses: drift_sides
WITH deciles AS (
    SELECT
        snapshot_date,
        list(churn_probability ORDER BY churn_probability) AS scores,
        (len(scores) - 1) * 9 AS tenths,
        scores[tenths // 10 + 1] AS below,
        below + (scores[(tenths + 9) // 10 + 1] - below) * (tenths % 10 / 10) AS top_from
    FROM drift_sides WHERE in_baseline GROUP BY snapshot_date
)
SELECT
    snapshot_date,
    count(*) FILTER (in_baseline) AS baseline_rows,
    count(*) FILTER (NOT in_baseline) AS current_rows,
    avg(churn_probability) FILTER (in_baseline) AS baseline_mean,
    avg(churn_probability) FILTER (NOT in_baseline) AS current_mean,
    current_mean - baseline_mean AS mean_shift,
    avg((churn_probability >= top_from)::INT) FILTER (in_baseline) AS baseline_top_decile_density,
    avg((churn_probability >= top_from)::INT) FILTER (NOT in_baseline) AS current_top_decile_density,
    abs(mean_shift) > 0.05 AS triggered
FROM drift_sides JOIN (SELECT snapshot_date, top_from FROM deciles) USING (snapshot_date)
GROUP BY snapshot_date
