"""Calibrate ranking scores into probabilities.

A calibrator is fitted on the validation snapshots and applied to the later test snapshots.
Training data is aggregated to one weighted row per distinct score, so repeated scores add no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    desc,
    exp,
    lit,
    max_by,
    min_by,
    rint,
    struct,
)

from holdfast.columns import SCORE, SNAPSHOT, TARGET
from holdfast.features.split import TEST_SNAPSHOTS, VALIDATION_SNAPSHOTS
from holdfast.functions.values import or_zero
from holdfast.operators.frames import scalar_aggregate, union_sections
from holdfast.operators.ranking import decile_calibration, ranking_metrics, score_levels
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.scores.feed import ROW_ID, labelled_scores
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

CALIBRATED = "calibrated_probability"


@dataclass(frozen=True)
class CalibrationData:
    """The `test` rows and the validation set's class counts, both in total and per score (`levels`)."""

    test: DataFrame
    levels: DataFrame
    levels_n: int
    positives: int
    negatives: int

    @classmethod
    def of(cls, scored: DataFrame) -> CalibrationData:
        dates = scored.select(SNAPSHOT).distinct().orderBy(desc(SNAPSHOT))
        latest_dates = [
            row[SNAPSHOT] for row in dates.take(TEST_SNAPSHOTS + VALIDATION_SNAPSHOTS)
        ]
        test = scored.filter(col(SNAPSHOT).isin(latest_dates[:TEST_SNAPSHOTS]))
        levels = materialize(
            scored.filter(col(SNAPSHOT).isin(latest_dates[TEST_SNAPSHOTS:]))
            .groupBy(SCORE)
            .agg(
                F.sum(TARGET).alias("positives"),
                F.sum(1 - col(TARGET)).alias("negatives"),
            )
        )
        counts = levels.agg(
            count("*"), or_zero(F.sum("positives")), or_zero(F.sum("negatives"))
        )
        return cls(test.select(ROW_ID, SCORE, TARGET), levels, *counts.first())

    def calibrated(
        self, calibrator: Callable[[CalibrationData], DataFrame]
    ) -> DataFrame:
        """Return the calibrated test rows, or no rows if the validation set lacks either class."""
        if self.positives and self.negatives:
            return calibrator(self)
        return uncalibrated(self).limit(0)


def uncalibrated(data: CalibrationData) -> DataFrame:
    return data.test.withColumn(CALIBRATED, col(SCORE))


def sigmoid(data: CalibrationData) -> DataFrame:
    """Apply Platt scaling: a logistic regression fitted to smoothed labels."""
    pos_target = (data.positives + 1) / (data.positives + 2)
    neg_target = 1 / (data.negatives + 2)

    def mean_target(positives, negatives):
        return (positives * pos_target + negatives * neg_target) / (
            positives + negatives
        )

    if data.levels_n == 1:
        return data.test.withColumn(
            CALIBRATED, lit(mean_target(data.positives, data.negatives))
        )
    positives = col("positives")
    negatives = col("negatives")
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", maxIter=100, tol=1e-9
    ).fit(
        data.levels.select(
            array_to_vector(array(SCORE)).alias("features"),
            mean_target(positives, negatives).alias("label"),
            (positives + negatives).alias("weight"),
        )
    )
    log_odds = col(SCORE) * float(model.coefficients[0]) + model.intercept
    return data.test.withColumn(CALIBRATED, 1 / (1 + exp(-log_odds)))


def isotonic(data: CalibrationData) -> DataFrame:
    """Apply isotonic regression, interpolating linearly within the fitted range and clipping outside it."""
    row_count = col("positives") + col("negatives")
    model = IsotonicRegression(
        featuresCol=SCORE, weightCol="weight", predictionCol=CALIBRATED
    ).fit(
        data.levels.select(
            SCORE,
            (col("positives") / row_count).alias("label"),
            row_count.alias("weight"),
        )
    )
    # Round to preserve ties: equal adjacent predictions can differ by floating-point error.
    return model.transform(data.test).withColumn(
        CALIBRATED, rint(col(CALIBRATED) * 1e12) / 1e12
    )


# Listed in order of preference, which breaks ties in calibration error.
CALIBRATORS = {"raw": uncalibrated, "sigmoid": sigmoid, "isotonic": isotonic}


def _calibration_data(spark: SparkSession, input_dir: str) -> CalibrationData:
    return CalibrationData.of(labelled_scores(Tables(spark, input_dir)["score_feed"]))


def sigmoid_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calibrate the test period's scores with a sigmoid fitted on the validation period."""
    return _calibration_data(spark, input_dir).calibrated(sigmoid)


def isotonic_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calibrate the test period's scores with an isotonic regression fitted on the validation period."""
    return _calibration_data(spark, input_dir).calibrated(isotonic)


def compare_calibrators(data: CalibrationData) -> DataFrame:
    """Compute ranking metrics and decile gaps for the `CALIBRATORS` and flag the lowest mean gap."""
    spark = data.test.sparkSession
    variant_col = "model_variant"
    calibrated_dfs = run_concurrently(
        spark, *[partial(data.calibrated, fn) for fn in CALIBRATORS.values()]
    )
    scored = union_sections(dict(zip(CALIBRATORS, calibrated_dfs, strict=True))).select(
        col("section").alias(variant_col), ROW_ID, col(CALIBRATED).alias(SCORE), TARGET
    )
    ranking, bins = run_concurrently(
        spark,
        lambda: ranking_metrics(scored, [variant_col], [ROW_ID]),
        lambda: decile_calibration(score_levels(scored, [variant_col]), [variant_col]),
    )
    gaps = bins.groupBy(variant_col).agg(
        avg("calibration_gap").alias("mean_calibration_gap"),
        max_by("calibration_gap", "bin").alias("top_bin_gap"),
    )
    metrics = materialize(
        ranking.select(
            variant_col, "rows_n", "roc_auc", "average_precision", "brier_score"
        ).join(gaps, variant_col)
    )
    sort_key = struct(
        F.round("mean_calibration_gap", 11),
        array_position(lit(list(CALIBRATORS)), col(variant_col)),
    )
    return metrics.withColumn(
        "is_winner",
        col(variant_col) == scalar_aggregate(metrics, min_by(variant_col, sort_key)),
    )


def calibration_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report whether raw, sigmoid or isotonic probabilities are best calibrated."""
    comparison = compare_calibrators(_calibration_data(spark, input_dir))
    return Store(spark, output_dir).report(
        "calibration_comparison", comparison, run_date, "csv"
    )
