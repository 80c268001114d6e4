SELECT
    (SELECT count(*) FROM shop_orders) AS order_rows,
    (SELECT count(*) FROM shop_customers) AS customer_rows,
    (SELECT count(*) FROM order_items) AS item_rows,
    (SELECT count(*) FROM order_payments) AS payment_rows,
    (SELECT count(*) FROM order_reviews) AS review_rows,
    (SELECT count(*) FROM products) AS product_rows,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase,
    count(DISTINCT customer_id) AS order_customer_ids,
    (SELECT count(DISTINCT customer_unique_id) FROM shop_customers) AS persons,
    count(DISTINCT customer_unique_id) AS ordering_persons,
    (SELECT min(review_score) FROM order_reviews) AS min_review_score,
    (SELECT max(review_score) FROM order_reviews) AS max_review_score,
    (SELECT avg(review_score) FROM order_reviews) AS avg_review_score,
    avg(items) AS avg_items_per_order,
    avg(paid) AS avg_payment_per_order,
    avg(stars) AS avg_order_review
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN (SELECT order_id, count(*) AS items FROM order_items GROUP BY 1) USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1) USING (order_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS stars FROM order_reviews GROUP BY 1) USING (order_id)
