WITH keyed (table_name, row_key, has_parent) AS (
    SELECT 'shop_orders', json_array(order_id), customer_id IN (SELECT customer_id FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', json_array(order_id, order_item_id), order_id IN (SELECT order_id FROM shop_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_payments', json_array(order_id, payment_sequential),
        order_id IN (SELECT order_id FROM shop_orders)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', json_array(review_id), order_id IN (SELECT order_id FROM shop_orders)
    FROM order_reviews
    UNION ALL
    SELECT 'score_feed', json_array(customer_unique_id, snapshot_date),
        customer_unique_id IN (SELECT customer_unique_id FROM shop_customers)
    FROM score_feed
    UNION ALL
    SELECT 'retention_actions', json_array(customer_unique_id, run_date_tag, action_type, channel, holdout),
        customer_unique_id IN (SELECT customer_unique_id FROM shop_customers)
    FROM retention_actions
), per_key AS (
    SELECT table_name, row_key, count(*) AS copies, count(*) FILTER (NOT has_parent) AS orphans
    FROM keyed GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS rows_n,
    rows_n - count(row_key) AS duplicate_rows,
    count(*) FILTER (copies > 1) AS duplicated_keys,
    coalesce(sum(orphans), 0)::BIGINT AS orphan_rows,
    duplicate_rows = 0 AS key_is_unique
FROM unnest(['shop_orders', 'order_items', 'order_payments', 'order_reviews', 'score_feed',
    'retention_actions']) AS audited (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
