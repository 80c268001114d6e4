SELECT
    payment_type,
    count(*) AS payments_n,
    count(DISTINCT order_id) AS orders_n,
    avg(payment_value) AS avg_payment_value
FROM order_payments
GROUP BY payment_type
