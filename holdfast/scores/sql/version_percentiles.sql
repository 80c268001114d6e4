-- Every fifth percentile of each version's scores.
-- uses: labelled_scores
SELECT
    version_name,
    pct::INT AS pct,
    (len(scores) - 1) * pct AS hundredths,
    scores[hundredths // 100 + 1] AS below,
    below + (scores[(hundredths + 99) // 100 + 1] - below) * (hundredths % 100 / 100) AS percentile
FROM (SELECT version_name, list(score ORDER BY score) AS scores FROM labelled_scores GROUP BY 1),
    range(0, 101, 5) AS percents (pct)
