"""Evaluate each model version's delivered scores against observed churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, try_divide, upper

from holdfast.columns import SCORE, SNAPSHOT, TIER
from holdfast.functions.tiers import TIERS
from holdfast.functions.values import to_indicator
from holdfast.operators.frames import explode_records, union_sections
from holdfast.operators.joins import broadcast_if_small
from holdfast.operators.ranking import (
    decile_calibration,
    ranking_metrics,
    score_levels,
    score_percentiles,
)
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.scores.feed import ROW_ID, VERSION, is_probability, labelled_scores
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# Score percentiles used as candidate thresholds for campaign targeting.
CUTOFF_PERCENTS = (50, 60, 70, 80, 90, 95)

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def _labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    return labelled_scores(Tables(spark, input_dir)["score_feed"])


def version_summary(scored: DataFrame) -> DataFrame:
    """Compute ranking metrics and tier shares for each model version."""
    tier_shares = scored.groupBy(VERSION).agg(
        *[
            avg(to_indicator(upper(TIER) == tier)).alias(f"{tier.lower()}_risk_share")
            for tier in TIERS
        ]
    )
    return ranking_metrics(scored, [VERSION], [ROW_ID]).join(tier_shares, VERSION)


def backtest(scored: DataFrame) -> DataFrame:
    """Compute the main ranking metrics per model version and snapshot."""
    return ranking_metrics(scored, [VERSION, SNAPSHOT], [ROW_ID]).select(
        VERSION,
        SNAPSHOT,
        "rows_n",
        col("label_prevalence").alias("observed_churn_rate"),
        col("mean_score").alias("avg_score"),
        "precision_at_top_10pct",
        "average_precision",
    )


def score_levels_with_value(scored: DataFrame) -> DataFrame:
    """Return each version's `score_levels` with customer value aggregated per score."""
    return score_levels(
        scored,
        [VERSION],
        F.sum("total_payment_value").alias("value_total"),
        count("total_payment_value").alias("valued_rows"),
    )


def targeting_sweep(levels: DataFrame) -> DataFrame:
    """Compute targeting metrics at `CUTOFF_PERCENTS` from `score_levels_with_value`, including all ties."""
    cutoffs = score_percentiles(levels, [VERSION], CUTOFF_PERCENTS).withColumnsRenamed(
        {"pct": "cutoff_pct", "percentile": "score_threshold"}
    )
    row_count = F.sum("rows_n")
    positives = F.sum("positives")
    return (
        levels.join(broadcast_if_small(cutoffs), VERSION)
        .filter(col(SCORE) >= col("score_threshold"))
        .groupBy(VERSION, "cutoff_pct", "score_threshold")
        .agg(
            row_count.alias("targeted_rows"),
            (row_count / F.max("rows_n_total")).alias("targeted_share"),
            (positives / row_count).alias("observed_churn_rate"),
            try_divide(positives, F.max("positives_total")).alias(
                "recall_at_threshold"
            ),
            try_divide(F.sum("value_total"), F.sum("valued_rows")).alias(
                "avg_total_payment_value"
            ),
        )
    )


def model_diagnostics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Evaluate each model version against observed churn.

    Returns the summary and publishes it, along with the threshold sweep, monthly backtest and
    calibration bins, as one CSV with a `section` column.
    """
    scored = _labelled(spark, input_dir)
    summary, monthly_metrics, levels = run_concurrently(
        spark,
        lambda: materialize(version_summary(scored)),
        lambda: backtest(scored),
        lambda: score_levels_with_value(scored),
    )
    report = union_sections(
        {
            "summary": summary,
            "thresholds": targeting_sweep(levels),
            "monthly_backtest": monthly_metrics,
            "calibration": decile_calibration(levels, [VERSION]),
        }
    )
    Store(spark, output_dir).table("model_diagnostics", run_date, "csv").publish(
        report.repartition(1)
    )
    return summary


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute audience size, precision, recall and customer value at each score threshold."""
    return targeting_sweep(score_levels_with_value(_labelled(spark, input_dir)))


def monthly_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether ranking quality is stable across snapshots."""
    return backtest(_labelled(spark, input_dir))


def calibration_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare predicted with observed churn in the score deciles of each version."""
    return decile_calibration(
        score_levels(_labelled(spark, input_dir), [VERSION]), [VERSION]
    )


def roc_pr_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute every point on each version's ROC and precision-recall curves."""
    true_positives = col("positives_from")
    predicted_positives = col("rows_n_from")
    negatives = col("rows_n_total") - col("positives_total")
    return score_levels(_labelled(spark, input_dir), [VERSION]).select(
        VERSION,
        col("level_no").alias("point_no"),
        col(SCORE).alias("threshold"),
        true_positives.alias("true_positives"),
        (predicted_positives - true_positives).alias("false_positives"),
        try_divide(true_positives, "positives_total").alias("recall"),
        try_divide(predicted_positives - true_positives, negatives).alias(
            "false_positive_rate"
        ),
        (true_positives / predicted_positives).alias("precision"),
    )


def approx_tier_thresholds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each snapshot's score thresholds in one pass, shuffling only quantile sketches."""
    quantiles = [percent / 100 for percent in CUTOFF_PERCENTS]
    estimates = (
        Tables(spark, input_dir)["score_feed"]
        .filter(is_probability())
        .groupBy(SNAPSHOT)
        .agg(
            count("*").alias("scores_n"),
            percentile_approx(SCORE, quantiles, _SKETCH_ACCURACY).alias("cutoffs"),
        )
    )
    cutoff_rows = explode_records(
        {
            "cutoff_pct": percent,
            "rows_n": col("scores_n"),
            "score_threshold": col("cutoffs")[i],
        }
        for i, percent in enumerate(CUTOFF_PERCENTS)
    )
    return estimates.select(SNAPSHOT, cutoff_rows)
