-- uses: customer_base_build
WITH horizon AS (SELECT max(order_purchase_timestamp) AS last_ts FROM shop_orders)
SELECT
    count(*) AS customers_n,
    avg(orders_n) AS orders_mean,
    median(orders_n) AS orders_median,
    avg(avg_order_value) AS avg_order_value_mean,
    avg(avg_review_score) AS avg_review_score_mean,
    median(customer_lifetime_days) AS lifetime_days_median,
    (SELECT last_ts FROM horizon) AS analysis_end,
    count(*) FILTER (last_purchase_timestamp <= last_ts - INTERVAL 90 DAY) AS churned_customers_n,
    churned_customers_n / nullif(customers_n, 0) AS churned_share
FROM customer_base_build, horizon
