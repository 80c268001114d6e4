-- uses: purchases, order_values
WITH persons AS (
    SELECT
        customer_unique_id,
        ((epoch_us((SELECT max(order_purchase_timestamp) FROM shop_orders)) - epoch_us(max(ts)))
            // 86400000000)::INT AS recency_days,
        count(*) AS orders_n,
        round(sum(order_value), 2) AS monetary_value
    FROM purchases JOIN order_values USING (order_id)
    GROUP BY customer_unique_id
), ranked AS (
    SELECT
        *,
        greatest(count(*) OVER () - 1, 1) AS steps,
        row_number() OVER (ORDER BY recency_days, customer_unique_id) - 1 AS r,
        row_number() OVER (ORDER BY orders_n, customer_unique_id) - 1 AS f,
        row_number() OVER (ORDER BY monetary_value, customer_unique_id) - 1 AS m
    FROM persons
)
SELECT
    customer_unique_id, recency_days, (recency_days >= 90)::INT AS churn_90d_flag, orders_n, monetary_value,
    ['Most recent', 'Recent', 'Stale', 'Most stale'][greatest(1, ceil(4 * r / steps))::INT] AS recency_band,
    ['Low frequency', 'Mid-low frequency', 'Mid-high frequency', 'High frequency']
        [greatest(1, ceil(4 * f / steps))::INT] AS frequency_band,
    ['Low value', 'Mid-low value', 'Mid-high value', 'High value']
        [greatest(1, ceil(4 * m / steps))::INT] AS monetary_band
FROM ranked
