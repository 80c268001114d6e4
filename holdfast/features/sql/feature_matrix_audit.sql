-- uses: feature_values
SELECT
    feature,
    count(*) AS rows_n,
    avg((NOT isfinite(v))::INT) AS missing_rate,
    avg((v = 0)::INT) AS zero_rate,
    min(v) FILTER (isfinite(v)) AS min_value,
    avg(v) FILTER (isfinite(v)) AS mean_value,
    max(v) FILTER (isfinite(v)) AS max_value
FROM feature_values
GROUP BY feature
