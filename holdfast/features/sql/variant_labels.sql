-- The labelled snapshots under each churn definition.
-- uses: purchases
WITH variants (variant_name, min_orders, min_tenure, multiplier, min_horizon, max_horizon) AS (
    VALUES ('V2A', 2, 90, 1.5, 90, 180), ('V2B', 3, 120, 1.5, 90, 180),
        ('V2C', 2, 90, 1.25, 75, 150), ('V2D', 3, 120, 1.25, 75, 150)
), days AS (
    SELECT unnest(generate_series(min(ts)::DATE + 180, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date,
        max(ts)::DATE AS last_day
    FROM purchases
), gaps AS (
    SELECT customer_unique_id, ts,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts)) AS gap
    FROM purchases
), history AS (
    SELECT
        customer_unique_id, snapshot_date, last_day,
        count(*) FILTER (ts <= snapshot_date) AS total_orders,
        (snapshot_date - min(ts)::DATE)::INT AS tenure_days,
        (snapshot_date - (max(ts) FILTER (ts <= snapshot_date))::DATE)::INT AS recency_days,
        median(gap) FILTER (ts <= snapshot_date) AS median_gap,
        min(ts) FILTER (ts > snapshot_date) AS next_ts
    FROM gaps, days
    WHERE day(snapshot_date) = 1
    GROUP BY customer_unique_id, snapshot_date, last_day
)
SELECT
    variant_name, customer_unique_id, snapshot_date, total_orders, tenure_days, recency_days,
    median_gap / 864e8 AS median_gap_days,
    least(greatest(round_even(median_gap * multiplier::DOUBLE / 864e8, 0), min_horizon), max_horizon)::INT
        AS adaptive_horizon_days,
    CASE WHEN next_ts <= snapshot_date + adaptive_horizon_days THEN 0 ELSE 1 END AS churn_label
FROM history, variants
WHERE total_orders >= min_orders AND tenure_days >= min_tenure AND snapshot_date <= last_day - max_horizon
