-- uses: ab_test_verdicts
WITH ranked AS (
    SELECT
        experiment_id, arm, p_value,
        (count(*) OVER (PARTITION BY experiment_id))::INT AS comparisons_n,
        (row_number() OVER (PARTITION BY experiment_id ORDER BY p_value, arm))::INT AS p_rank,
        p_value < 0.05 / comparisons_n AS bonferroni_significant,
        0.05::DOUBLE / (comparisons_n - p_rank + 1) AS holm_threshold
    FROM ab_test_verdicts
    WHERE verdict NOT IN ('not_recommended_guardrail', 'insufficient_sample')
)
SELECT
    *,
    NOT EXISTS (
        SELECT 1 FROM ranked earlier
        WHERE earlier.experiment_id = r.experiment_id AND earlier.p_rank <= r.p_rank
            AND earlier.p_value > earlier.holm_threshold
    ) AS holm_significant
FROM ranked r
