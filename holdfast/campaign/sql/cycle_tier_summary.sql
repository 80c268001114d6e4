SELECT
    campaign_cycle,
    coalesce(upper(risk_tier), 'MEDIUM') AS risk_tier,
    count(*) AS actions_n,
    count(DISTINCT customer_unique_id) AS customers_n,
    count(*) FILTER (execution_status = 'sent') AS dispatched,
    count(*) FILTER (holdout) AS holdouts,
    campaign_cycle = max(campaign_cycle) OVER () AS is_latest
FROM retention_actions
WHERE campaign_cycle IS NOT NULL
GROUP BY 1, 2
