-- uses: arm_rates
WITH planned AS (
    SELECT *, conversion_rate AS p0, mde_points / 100 AS d, p0 + d AS p1, (p0 + p1) / 2 AS p
    FROM arm_rates, unnest([1, 2, 3, 5]) AS lifts (mde_points)
    WHERE arm = 'control' AND invalid_rows = 0
)
SELECT
    experiment_id,
    mde_points,
    users_n AS control_n,
    p0 AS baseline_rate,
    CASE WHEN p1 <= 1 THEN ceil((1.959963984540054 * sqrt(2 * p * (1 - p))
        + 0.8416212335729143 * sqrt(p0 * (1 - p0) + p1 * (1 - p1))) ^ 2 / d ^ 2)::BIGINT END AS required_n,
    control_n >= required_n AS large_enough
FROM planned
