SELECT
    order_status,
    count(*) AS orders_n,
    count(*) / (SELECT count(*) FROM shop_orders) AS order_share,
    count(*) - count(order_purchase_timestamp) AS purchase_nulls,
    count(*) - count(order_approved_at) AS approved_nulls,
    count(*) - count(order_delivered_carrier_date) AS carrier_nulls,
    count(*) - count(order_delivered_customer_date) AS delivered_nulls,
    count(*) - count(order_estimated_delivery_date) AS estimated_nulls
FROM shop_orders
GROUP BY order_status
