-- uses: churn_labels, order_layer_build
WITH layer AS (
    SELECT *, order_purchase_timestamp AS ts,
        (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts))) / 864e8 AS gap
    FROM order_layer_build
)
SELECT
    customer_unique_id,
    snapshot_date,
    first(o.customer_state ORDER BY ts DESC, order_id DESC) FILTER (o.customer_state IS NOT NULL)
        AS customer_state,
    sum(delivered_flag)::BIGINT AS delivered_orders,
    sum(items_n)::BIGINT AS total_items,
    sum(o.total_payment_value) AS total_payment_value,
    sum(o.total_item_price) AS total_item_price,
    sum(o.total_freight_value) AS total_freight_value,
    sum(distinct_products_n)::BIGINT AS distinct_products_total,
    sum(distinct_categories_n)::BIGINT AS distinct_categories_total,
    sum(credit_card_value) AS credit_card_value_total,
    sum(boleto_value) AS boleto_value_total,
    sum(voucher_value) AS voucher_value_total,
    sum(debit_card_value) AS debit_card_value_total,
    avg(o.total_payment_value) AS avg_order_value,
    avg(o.avg_review_score) AS avg_review_score,
    max(o.max_installments) AS max_installments,
    max(payment_types_n) AS distinct_payment_types,
    avg((delivery_delay_days > 0)::INT) AS late_delivery_rate_total,
    avg(gap) AS mean_gap_days,
    coalesce(stddev_samp(gap), 0) AS std_gap_days
FROM churn_labels JOIN layer o USING (customer_unique_id)
WHERE ts <= snapshot_date
GROUP BY customer_unique_id, snapshot_date
