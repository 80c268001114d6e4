-- uses: purchases, order_values
SELECT customer_unique_id, as_of_date, count(*) AS orders_30d, sum(order_value) AS revenue_30d
FROM (SELECT *, ts::DATE + unnest(range(32))::INT AS as_of_date FROM purchases)
JOIN order_values USING (order_id)
WHERE ts > as_of_date - 30 AND ts <= as_of_date
GROUP BY customer_unique_id, as_of_date
