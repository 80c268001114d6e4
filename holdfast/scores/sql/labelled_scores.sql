-- Feed rows with a valid score and an observed outcome.
SELECT *, churn_probability AS score, observed_target AS y
FROM score_feed
WHERE churn_probability BETWEEN 0 AND 1 AND observed_target IN (0, 1)
