-- Actions with a time and a known tier, normalized, with both kinds of window.
SELECT
    *,
    CASE risk_tier WHEN 'HIGH' THEN 14 WHEN 'MEDIUM' THEN 21 ELSE 30 END AS tier_days,
    coalesce(holdout_window_days, tier_days) AS window_days,
    executed_at + to_days(window_days) AS window_end
FROM (
    SELECT * REPLACE (coalesce(upper(risk_tier), 'MEDIUM') AS risk_tier, coalesce(holdout, false) AS holdout)
    FROM retention_actions
)
WHERE executed_at IS NOT NULL AND risk_tier IN ('HIGH', 'MEDIUM', 'LOW')
