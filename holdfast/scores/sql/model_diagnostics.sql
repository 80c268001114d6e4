-- uses: labelled_scores
WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY version_name) AS n,
        row_number() OVER (PARTITION BY version_name ORDER BY score DESC, feed_row_id) AS place,
        avg(y) OVER (PARTITION BY version_name ORDER BY score DESC) AS precision_here,
        rank() OVER (PARTITION BY version_name ORDER BY score)
            + (count(*) OVER (PARTITION BY version_name, score) - 1) / 2 AS mid_rank
    FROM labelled_scores
)
SELECT
    version_name,
    count(*) AS rows_n,
    avg(y) AS label_prevalence,
    avg(score) AS mean_score,
    avg((score - y) ^ 2) AS brier_score,
    (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
    avg(precision_here) FILTER (y = 1) AS average_precision,
    avg(y) FILTER (place <= ceil(n / 100)) AS precision_at_top_1pct,
    avg(y) FILTER (place <= ceil(n / 20)) AS precision_at_top_5pct,
    avg(y) FILTER (place <= ceil(n / 10)) AS precision_at_top_10pct,
    count(*) FILTER (upper(risk_tier) = 'HIGH') / rows_n AS high_risk_share,
    count(*) FILTER (upper(risk_tier) = 'MEDIUM') / rows_n AS medium_risk_share,
    count(*) FILTER (upper(risk_tier) = 'LOW') / rows_n AS low_risk_share
FROM ranked
GROUP BY version_name
