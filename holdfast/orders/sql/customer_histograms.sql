-- uses: purchases, order_values
WITH persons AS (
    SELECT
        count(*)::DOUBLE AS orders_n,
        avg(order_value) AS avg_order_value,
        ((epoch_us((SELECT max(ts) FROM purchases)) - epoch_us(max(ts))) // 86400000000)::DOUBLE
            AS recency_days
    FROM purchases JOIN order_values USING (order_id)
    GROUP BY customer_unique_id
), measured AS (
    SELECT * FROM (UNPIVOT persons ON orders_n, avg_order_value, recency_days INTO NAME metric VALUE v)
    WHERE isfinite(v)
), ranges AS (
    SELECT metric, min(v) AS lo, max(v) AS hi FROM measured GROUP BY metric
), binned AS (
    SELECT metric, CASE WHEN hi = lo THEN 0 WHEN v = hi THEN 29 ELSE floor(30 * (v - lo) / (hi - lo)) END AS b
    FROM measured JOIN ranges USING (metric)
)
SELECT
    m.metric,
    bin::INT AS bin,
    lo + bin * (hi - lo) / 30 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
    (SELECT count(*) FROM binned WHERE binned.metric = m.metric AND b = bins.bin) AS customers_n
FROM unnest(['orders_n', 'avg_order_value', 'recency_days']) AS m (metric)
LEFT JOIN ranges USING (metric), range(30) AS bins (bin)
