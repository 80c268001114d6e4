-- What was paid for every order, 0 if nothing.
SELECT order_id, coalesce(sum(payment_value), 0) AS order_value
FROM shop_orders LEFT JOIN order_payments USING (order_id)
GROUP BY order_id
