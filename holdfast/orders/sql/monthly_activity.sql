-- uses: order_values
SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(*) AS orders_n,
    count(DISTINCT customer_unique_id) AS active_customers_n,
    sum(order_value) AS revenue_total,
    revenue_total / nullif(active_customers_n, 0) AS revenue_per_active_customer
FROM shop_orders JOIN order_values USING (order_id) LEFT JOIN shop_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
