SELECT
    customer_unique_id,
    first(customer_state ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC)
        FILTER (customer_state IS NOT NULL) AS customer_state,
    min(order_purchase_timestamp) AS first_purchase_timestamp,
    max(order_purchase_timestamp) AS last_purchase_timestamp,
    count(*) AS orders_n,
    count(*) FILTER (order_status = 'delivered') AS delivered_orders_n,
    coalesce(sum(items), 0)::BIGINT AS total_items_n,
    coalesce(sum(paid), 0) AS total_payment_value,
    coalesce(sum(price), 0) AS total_item_price,
    coalesce(sum(freight), 0) AS total_freight_value,
    avg(stars) AS avg_review_score,
    max(installments) AS max_installments,
    ((epoch_us(last_purchase_timestamp) - epoch_us(first_purchase_timestamp)) // 86400000000)::INT
        AS customer_lifetime_days,
    total_payment_value / orders_n AS avg_order_value,
    total_items_n / orders_n AS avg_items_per_order
FROM shop_orders
JOIN shop_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS items, sum(price) AS price, sum(freight_value) AS freight
    FROM order_items GROUP BY 1) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS installments
    FROM order_payments GROUP BY 1) USING (order_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS stars FROM order_reviews GROUP BY 1) USING (order_id)
GROUP BY customer_unique_id
