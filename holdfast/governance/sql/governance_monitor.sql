-- uses: score_drift, feature_drift, tier_stability, tier_holdout_lift
SELECT snapshot_date, 'feature_drift:' || feature AS check_name, ks_stat AS value,
    0.15::DOUBLE AS threshold, triggered
FROM feature_drift
UNION ALL
SELECT snapshot_date, 'score_mean_shift', mean_shift, 0.05, triggered FROM score_drift
UNION ALL
SELECT snapshot_date, 'high_tier_share', coalesce(current_share, 0), 0.30, coalesce(current_share, 0) > 0.30
FROM score_drift LEFT JOIN (SELECT * FROM tier_stability WHERE risk_tier = 'HIGH') USING (snapshot_date)
UNION ALL
SELECT snapshot_date, 'negative_holdout_lift:' || risk_tier, holdout_lift, 0, holdout_lift < 0
FROM tier_holdout_lift, (SELECT snapshot_date FROM score_drift ORDER BY snapshot_date DESC LIMIT 1)
