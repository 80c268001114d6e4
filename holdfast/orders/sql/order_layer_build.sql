-- uses: purchases
WITH items AS (
    SELECT
        order_id,
        count(*) AS n,
        count(DISTINCT product_id) AS products_n,
        count(DISTINCT seller_id) AS sellers_n,
        sum(price) AS price,
        sum(freight_value) AS freight,
        count(DISTINCT coalesce(product_category_name_english, product_category_name, 'unknown'))
            AS categories_n
    FROM order_items LEFT JOIN products USING (product_id)
    GROUP BY order_id
), payments AS (
    SELECT
        order_id,
        sum(payment_value) AS paid,
        max(payment_installments) AS installments,
        count(DISTINCT payment_type) AS types_n,
        sum(payment_value) FILTER (payment_type = 'credit_card') AS credit_card,
        sum(payment_value) FILTER (payment_type = 'boleto') AS boleto,
        sum(payment_value) FILTER (payment_type = 'voucher') AS voucher,
        sum(payment_value) FILTER (payment_type = 'debit_card') AS debit_card
    FROM order_payments
    GROUP BY order_id
)
SELECT
    order_id, customer_unique_id, customer_state, order_purchase_timestamp,
    coalesce(n, 0) AS items_n,
    coalesce(products_n, 0) AS distinct_products_n,
    coalesce(sellers_n, 0) AS distinct_sellers_n,
    coalesce(price, 0) AS total_item_price,
    coalesce(freight, 0) AS total_freight_value,
    coalesce(categories_n, 0) AS distinct_categories_n,
    coalesce(paid, 0) AS total_payment_value,
    coalesce(installments, 0) AS max_installments,
    coalesce(types_n, 0) AS payment_types_n,
    coalesce(credit_card, 0) AS credit_card_value,
    coalesce(boleto, 0) AS boleto_value,
    coalesce(voucher, 0) AS voucher_value,
    coalesce(debit_card, 0) AS debit_card_value,
    coalesce(stars, 0) AS avg_review_score,
    coalesce((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 864e8, 0)
        AS delivery_delay_days,
    (order_status IS NOT DISTINCT FROM 'delivered')::INT AS delivered_flag
FROM purchases
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS stars FROM order_reviews GROUP BY 1) USING (order_id)
