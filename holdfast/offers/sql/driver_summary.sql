-- uses: driver_offers
SELECT
    risk_tier, top_driver_group, recommended_offer_type,
    count(*) AS rows_n,
    count(*) / sum(count(*)) OVER (PARTITION BY risk_tier) AS share_within_tier,
    avg(churn_probability) AS avg_probability,
    avg(observed_target) FILTER (observed_target IN (0, 1)) AS observed_churn_rate,
    avg(recommended_discount_pct) AS avg_discount_pct,
    first(customer_unique_id ORDER BY churn_probability DESC, feed_row_id) AS highest_risk_customer,
    first(customer_unique_id ORDER BY churn_probability, feed_row_id) AS lowest_risk_customer
FROM driver_offers JOIN standing_predictions USING (customer_unique_id, snapshot_date, risk_tier)
GROUP BY risk_tier, top_driver_group, recommended_offer_type
