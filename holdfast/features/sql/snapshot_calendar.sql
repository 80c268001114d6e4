-- uses: purchases
WITH days AS (
    SELECT
        min(ts)::DATE AS first_day,
        max(ts)::DATE AS last_day,
        unnest(generate_series(first_day + 180, last_day - 150, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM purchases
), buyers AS (
    SELECT days.*, customer_unique_id, count(*) AS orders_n, min(ts)::DATE AS since
    FROM days JOIN purchases ON ts <= snapshot_date
    WHERE day(snapshot_date) = 1
    GROUP BY ALL
)
SELECT
    snapshot_date,
    (snapshot_date - first_day)::INT AS history_days,
    (last_day - snapshot_date)::INT AS follow_up_days,
    count(*) AS buyers_n,
    count(*) FILTER (orders_n >= 2) AS repeat_buyers_n,
    count(*) FILTER (orders_n >= 2 AND snapshot_date - since >= 90) AS eligible_n
FROM buyers
GROUP BY ALL
