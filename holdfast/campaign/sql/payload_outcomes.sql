-- The dispatch of the payload without its coupon codes.
-- uses: retention_payload_build, opt_out_upsert
WITH today AS (
    SELECT * FROM retention_actions WHERE run_date_tag = '20260530'
), screened AS (
    SELECT
        *,
        [c FOR c IN string_split(primary_channels, ',')
            IF NOT list_has_any(coalesce(blocked, []), [c, 'all'])] AS allowed_channels,
        CASE
            WHEN control_group_flag THEN 'holdout'
            WHEN top_driver_group = 'unassigned_sample_gap' THEN 'unexplained'
            WHEN risk_tier = 'LOW' THEN 'low_tier_dispatch_deferred_td12'
            WHEN customer_unique_id IN (SELECT customer_unique_id FROM today) THEN 'already_logged'
            WHEN len(allowed_channels) = 0 THEN 'opted_out'
        END AS barred
    FROM retention_payload_build
    LEFT JOIN (SELECT customer_unique_id, list(channel) AS blocked FROM opt_out_upsert WHERE active GROUP BY 1)
        USING (customer_unique_id)
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM retention_payload_build)
), ranked AS (
    SELECT
        *,
        CASE WHEN barred IS NULL THEN row_number()
            OVER (PARTITION BY risk_tier, barred ORDER BY churn_probability DESC, customer_unique_id) END AS queue_rank,
        (SELECT count(*) FROM today
            WHERE execution_status = 'sent' AND coalesce(upper(today.risk_tier), 'MEDIUM') = screened.risk_tier) AS sent
    FROM screened
)
SELECT
    customer_unique_id, snapshot_date, risk_tier, churn_probability, recommended_offer_type, allowed_channels,
    coalesce(barred, if(queue_rank + sent > if(risk_tier = 'HIGH', 600, 1200), 'over_daily_cap', 'send')) AS outcome,
    queue_rank
FROM ranked
