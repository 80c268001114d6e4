WITH counts AS (
    SELECT
        experiment_id,
        arm,
        count(*) AS users_n,
        count(*) FILTER (converted NOT IN (0, 1) OR opt_out NOT IN (0, 1)) AS invalid_rows,
        count(*) FILTER (converted = 1) AS conversions,
        count(*) FILTER (opt_out = 1) AS opt_outs,
        if(invalid_rows = 0, conversions / users_n, NULL) AS conversion_rate,
        if(invalid_rows = 0, opt_outs / users_n, NULL) AS opt_out_rate
    FROM experiment_arms GROUP BY experiment_id, arm
), bounded AS (
    SELECT
        *,
        1.959963984540054::DOUBLE ^ 2 / users_n AS k,
        [[(p + k / 2 + side * sqrt(k * p * (1 - p) + k * k / 4)) / (1 + k) FOR side IN [-1, 1]]
            FOR p IN [conversion_rate, opt_out_rate]] AS ends
    FROM counts
)
SELECT
    * EXCLUDE (k, ends),
    ends[1][1] AS conversion_ci_low,
    ends[1][2] AS conversion_ci_high,
    ends[2][1] AS opt_out_ci_low,
    ends[2][2] AS opt_out_ci_high
FROM bounded
