-- uses: snapshot_lifetime_features, snapshot_window_features
WITH joined AS (
    SELECT *
    FROM churn_labels
    JOIN snapshot_lifetime_features USING (customer_unique_id, snapshot_date)
    JOIN (
        SELECT
            customer_unique_id,
            snapshot_date,
            max(COLUMNS(* EXCLUDE (customer_unique_id, snapshot_date, window_days)))
                FILTER (window_days = 30) AS "\0_30d",
            max(COLUMNS(* EXCLUDE (customer_unique_id, snapshot_date, window_days)))
                FILTER (window_days = 60) AS "\0_60d",
            max(COLUMNS(* EXCLUDE (customer_unique_id, snapshot_date, window_days)))
                FILTER (window_days = 90) AS "\0_90d",
            max(COLUMNS(* EXCLUDE (customer_unique_id, snapshot_date, window_days)))
                FILTER (window_days = 180) AS "\0_180d"
        FROM snapshot_window_features
        GROUP BY customer_unique_id, snapshot_date
    ) USING (customer_unique_id, snapshot_date)
)
SELECT
    * EXCLUDE (churn_label),
    if(orders_90d > 0, orders_30d / orders_90d, 0) AS orders_30_to_90_ratio,
    if(revenue_90d > 0, revenue_30d / revenue_90d, 0) AS revenue_30_to_90_ratio,
    orders_90d / total_orders AS orders_90d_share,
    delivered_orders / total_orders AS delivered_order_share,
    if(total_payment_value > 0, credit_card_value_total / total_payment_value, 0) AS credit_card_share_total,
    if(total_payment_value > 0, boleto_value_total / total_payment_value, 0) AS boleto_share_total,
    if(total_payment_value > 0, voucher_value_total / total_payment_value, 0) AS voucher_share_total,
    if(total_payment_value > 0, debit_card_value_total / total_payment_value, 0) AS debit_card_share_total,
    (total_orders > 1)::INT AS is_repeat_customer,
    (orders_30d > 0)::INT AS active_last_30d,
    (orders_60d > 0)::INT AS active_last_60d,
    churn_label
FROM joined
