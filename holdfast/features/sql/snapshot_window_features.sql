-- uses: churn_labels, order_layer_build
SELECT
    l.customer_unique_id,
    snapshot_date,
    window_days,
    count(order_id) AS orders,
    coalesce(sum(delivered_flag), 0)::BIGINT AS delivered_orders,
    coalesce(sum(items_n), 0)::BIGINT AS items,
    coalesce(sum(total_payment_value), 0) AS revenue,
    coalesce(avg(total_payment_value), 0) AS avg_order_value,
    coalesce(avg(o.avg_review_score), 0) AS avg_review_score,
    coalesce(sum(distinct_products_n), 0)::BIGINT AS distinct_products,
    coalesce(sum(distinct_categories_n), 0)::BIGINT AS distinct_categories,
    coalesce(sum(o.credit_card_value), 0) AS credit_card_value,
    coalesce(sum(o.boleto_value), 0) AS boleto_value,
    coalesce(sum(o.voucher_value), 0) AS voucher_value,
    coalesce(sum(o.debit_card_value), 0) AS debit_card_value,
    coalesce(avg((delivery_delay_days > 0)::INT), 0) AS late_delivery_rate
FROM (SELECT *, unnest([30, 60, 90, 180]) AS window_days FROM churn_labels) l
LEFT JOIN order_layer_build o
    ON o.customer_unique_id = l.customer_unique_id
    AND order_purchase_timestamp > snapshot_date - window_days
    AND order_purchase_timestamp <= snapshot_date
GROUP BY l.customer_unique_id, snapshot_date, window_days
