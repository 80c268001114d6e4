-- uses: usable_actions, purchases
SELECT id AS action_id, order_id, customer_unique_id, risk_tier, holdout, ts AS order_ts
FROM usable_actions JOIN purchases USING (customer_unique_id)
WHERE ts BETWEEN executed_at AND executed_at + to_days(tier_days)
