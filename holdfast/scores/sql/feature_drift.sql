-- uses: drift_sides
WITH measured AS (
    SELECT
        snapshot_date,
        in_baseline,
        unnest(['recency_days', 'total_orders', 'total_payment_value', 'orders_30d', 'orders_90d'])
            AS feature,
        unnest([recency_days, total_orders, nullif(total_payment_value, 'NaN'), orders_30d, orders_90d]) AS v
    FROM drift_sides
), shares AS (
    SELECT
        *,
        count(v) FILTER (in_baseline) OVER (pair ORDER BY v)
            / nullif(count(v) FILTER (in_baseline) OVER pair, 0) AS baseline_share,
        count(v) FILTER (NOT in_baseline) OVER (pair ORDER BY v)
            / nullif(count(v) FILTER (NOT in_baseline) OVER pair, 0) AS current_share
    FROM measured
    WINDOW pair AS (PARTITION BY snapshot_date, feature)
)
SELECT
    snapshot_date,
    feature,
    avg(v) FILTER (in_baseline) AS baseline_mean,
    avg(v) FILTER (NOT in_baseline) AS current_mean,
    coalesce(max(abs(baseline_share - current_share)), 0) AS ks_stat,
    round(ks_stat, 9) > 0.15 AS triggered
FROM shares
GROUP BY snapshot_date, feature
