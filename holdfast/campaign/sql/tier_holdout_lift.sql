-- uses: campaign_kpis
WITH sides AS (
    SELECT * FROM campaign_kpis WHERE closed_evaluations > 0
    QUALIFY window_days = min(window_days) OVER (PARTITION BY risk_tier, holdout)
)
SELECT
    risk_tier,
    t.window_days AS treated_days,
    h.window_days AS holdout_days,
    t.closed_evaluations AS treated_n,
    h.closed_evaluations AS holdout_n,
    t.conversion_rate AS treated_conversion_rate,
    h.conversion_rate AS holdout_conversion_rate,
    t.conversion_rate - h.conversion_rate AS holdout_lift
FROM sides t JOIN sides h USING (risk_tier)
WHERE h.holdout AND NOT t.holdout
