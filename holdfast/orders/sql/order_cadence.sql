-- uses: purchases, order_values
WITH valued AS (
    SELECT order_id, customer_unique_id, ts, order_value FROM purchases JOIN order_values USING (order_id)
), earlier AS (
    SELECT a.order_id, b.order_value, (epoch_us(a.ts) - epoch_us(b.ts)) // 86400000000 AS age
    FROM valued a JOIN valued b ON a.customer_unique_id = b.customer_unique_id AND b.ts <= a.ts
), windows AS (
    SELECT
        order_id,
        count(*) FILTER (age < 30) AS orders_30d, sum(order_value) FILTER (age < 30) AS revenue_30d,
        count(*) FILTER (age < 60) AS orders_60d, sum(order_value) FILTER (age < 60) AS revenue_60d,
        count(*) FILTER (age < 90) AS orders_90d, sum(order_value) FILTER (age < 90) AS revenue_90d,
        count(*) FILTER (age < 180) AS orders_180d, sum(order_value) FILTER (age < 180) AS revenue_180d
    FROM earlier GROUP BY order_id
)
SELECT
    order_id,
    customer_unique_id,
    row_number() OVER person AS order_seq,
    (epoch_us(ts) - epoch_us(lag(ts) OVER person)) / 864e8 AS gap_days,
    (epoch_us(lead(ts) OVER person) - epoch_us(ts)) / 864e8 AS days_to_next_order,
    windows.* EXCLUDE (order_id)
FROM valued JOIN windows USING (order_id)
WINDOW person AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)
