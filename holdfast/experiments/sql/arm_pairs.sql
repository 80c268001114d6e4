-- Each valid variant, b, beside its valid control, a.
-- uses: arm_rates
SELECT experiment_id, b.arm, a, b
FROM arm_rates a JOIN arm_rates b USING (experiment_id)
WHERE a.arm = 'control' AND b.arm <> 'control' AND a.invalid_rows = 0 AND b.invalid_rows = 0
