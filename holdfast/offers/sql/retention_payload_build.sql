-- uses: driver_offers, holdout_assignment
SELECT
    customer_unique_id, snapshot_date, churn_probability, observed_target, risk_tier,
    coalesce(o.top_driver_group, 'unassigned_sample_gap') AS top_driver_group,
    coalesce(o.ltv_segment, 'UNASSIGNED') AS ltv_segment,
    coalesce(o.vip_human_touch_flag, false) AS vip_human_touch_flag,
    CASE
        WHEN risk_tier = 'LOW' THEN 'loyalty_fidelizacion'
        WHEN risk_tier = 'MEDIUM' THEN 'nurturing_recomendaciones'
        WHEN o.top_driver_group = 'recency' THEN 'reactivacion_fuerte'
        WHEN o.top_driver_group = 'frequency' THEN 'compra_recurrente'
        WHEN o.top_driver_group = 'logistics' THEN 'desculpas_prioridade'
        WHEN o.top_driver_group = 'monetary' THEN 'bundle_upsell_exclusivo'
        WHEN o.top_driver_group = 'category' THEN 'cupon_categoria'
        ELSE 'personalizado_categoria'
    END AS recommended_offer_type,
    CASE WHEN o.vip_human_touch_flag THEN 30 WHEN risk_tier = 'HIGH' THEN 25
        WHEN risk_tier = 'MEDIUM' THEN 12 ELSE 0 END AS recommended_discount_pct,
    risk_tier <> 'LOW' AS free_shipping_flag,
    if(risk_tier = 'LOW', 'email,in_app', 'email,push') AS primary_channels,
    CASE risk_tier WHEN 'HIGH' THEN 4 WHEN 'MEDIUM' THEN 2 ELSE 1 END AS journey_stage_count,
    control_group_flag,
    h.send_action_flag,
    concat_ws('-', risk_tier[1], strftime(snapshot_date, '%Y%m%d'), upper(replace(customer_unique_id, ' ', '')))
        AS offer_code_stub
FROM standing_predictions
LEFT JOIN driver_offers o USING (customer_unique_id, snapshot_date, risk_tier)
JOIN holdout_assignment h USING (customer_unique_id, snapshot_date)
