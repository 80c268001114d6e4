-- uses: labelled_scores
WITH points AS (
    SELECT DISTINCT
        version_name,
        dense_rank() OVER downwards AS point_no,
        score AS threshold,
        (sum(y) OVER downwards)::BIGINT AS true_positives,
        (sum(1 - y) OVER downwards)::BIGINT AS false_positives
    FROM labelled_scores
    WINDOW downwards AS (PARTITION BY version_name ORDER BY score DESC)
)
SELECT
    *,
    true_positives / nullif(max(true_positives) OVER (PARTITION BY version_name), 0) AS recall,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY version_name), 0)
        AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS "precision"
FROM points
