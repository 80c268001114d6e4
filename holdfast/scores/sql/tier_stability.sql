-- uses: drift_sides
WITH counted AS (
    SELECT
        snapshot_date,
        upper(risk_tier) AS tier,
        count(*) FILTER (in_baseline) AS b,
        count(*) FILTER (NOT in_baseline) AS c
    FROM drift_sides WHERE risk_tier IS NOT NULL GROUP BY ALL
)
SELECT
    snapshot_date,
    tier AS risk_tier,
    b / greatest(sum(b) OVER (PARTITION BY snapshot_date), 1) AS baseline_share,
    c / greatest(sum(c) OVER (PARTITION BY snapshot_date), 1) AS current_share,
    current_share - baseline_share AS share_delta,
    tier = 'HIGH' AND current_share > 0.30 AS triggered
FROM counted
