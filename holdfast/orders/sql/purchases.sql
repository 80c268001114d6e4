-- Orders that have a purchase time and a known buyer.
SELECT o.*, order_purchase_timestamp AS ts, c.customer_unique_id, c.customer_state
FROM shop_orders o JOIN shop_customers c USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
