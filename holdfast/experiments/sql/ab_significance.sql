-- uses: arm_pairs
WITH tables AS (
    SELECT
        experiment_id, arm,
        a.conversions AS xa, a.users_n AS na, b.conversions AS xb, b.users_n AS nb,
        xa + xb AS x, na + nb AS n,
        least(xa, xb, na - xa, nb - xb) AS min_cell,
        abs(xa / na - xb / nb) AS gap,
        nullif(sqrt(x / n * (1 - x / n) * (1 / na + 1 / nb)), 0) AS se0,
        nullif(sqrt(xa / na * (1 - xa / na) / na + xb / nb * (1 - xb / nb) / nb), 0) AS se1
    FROM arm_pairs
), distributions AS (
    SELECT
        *,
        -- The normal distribution function, by Simpson's rule from 0.
        [0.5 + list_sum([if(i IN (0, 8000), 1, 2 + 2 * (i % 2)) * exp(-((z * i / 8000) ^ 2) / 2)
                FOR i IN range(8001)]) * z / 24000 / sqrt(2 * pi())
            FOR z IN [gap / se0, (gap - 1.959964 * se0) / se1]] AS cdf,
        [exp(lgamma(na + 1) - lgamma(k + 1) - lgamma(na - k + 1)
                + lgamma(nb + 1) - lgamma(x - k + 1) - lgamma(nb - x + k + 1)
                - lgamma(n + 1) + lgamma(x + 1) + lgamma(n - x + 1))
            FOR k IN generate_series(greatest(0, x - nb), least(x, na))] AS chances
    FROM tables
), tested AS (
    SELECT
        *,
        if(min_cell >= 5, 2 * (1 - cdf[1]),
            list_sum([c FOR c IN chances IF c <= chances[xa - greatest(0, x - nb) + 1] * (1 + 1e-7)])) AS p
    FROM distributions
)
SELECT
    experiment_id, arm, min_cell,
    if(min_cell >= 5, 'z_test', 'fisher_exact') AS test_used,
    if(p < 1e-9, 0, p) AS p_value,
    coalesce(cdf[2], 0) AS power_achieved
FROM tested
