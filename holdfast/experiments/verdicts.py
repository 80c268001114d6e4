"""Significance tests, guardrail checks and verdicts for each variant (B) against its control (A)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when

from holdfast.errors import ConfigurationError
from holdfast.experiments.arms import (
    ARM_KEY,
    CONTROL,
    EXPERIMENT,
    count_by_arm,
    is_valid,
    is_valid_control,
    read_arms,
)
from holdfast.functions import statistics
from holdfast.functions.values import first_match, or_zero
from holdfast.operators.frames import union_all
from holdfast.session import materialize
from holdfast.sources.store import Store

ALPHA = 0.05
OPT_OUT_GUARDRAIL = 0.02

GUARDRAIL_VERDICT = "not_recommended_guardrail"
INSUFFICIENT_VERDICT = "insufficient_sample"

# Minimum count per contingency table cell for the normal approximation to be reliable.
_MIN_CELL_COUNT = 5
_MIN_REPORTED_P_VALUE = 1e-9


def compute_significance(arm_counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run a significance test for each valid variant that has a valid control.

    Returns one row per variant with the test results and both arms' counts as structs `a` and `b`.
    """
    if not 0 < alpha < 1:
        raise ConfigurationError(f"alpha must lie between 0 and 1, not {alpha}")
    arm_stats = struct(
        "users_n",
        "conversions",
        "opt_outs",
        (col("conversions") / col("users_n")).alias("conversion_rate"),
        (col("opt_outs") / col("users_n")).alias("opt_out_rate"),
    )
    controls = arm_counts.filter(is_valid_control()).select(
        EXPERIMENT, arm_stats.alias("a")
    )
    variants = arm_counts.filter(is_valid() & (col("arm") != CONTROL)).select(
        *ARM_KEY, arm_stats.alias("b")
    )

    count_columns = [
        col(f"{side}.{count}") for side in "ab" for count in ("conversions", "users_n")
    ]
    lift = col("b.conversion_rate") - col("a.conversion_rate")
    margin = F.abs(lift) - round(
        statistics.critical_value(alpha), 6
    ) * statistics.pooled_standard_error(*count_columns)
    pairs = variants.join(controls, EXPERIMENT).withColumns(
        {
            "conversion_lift": lift,
            "cell": statistics.smallest_cell(*count_columns),
            "z": statistics.z_statistic(*count_columns),
            "power_z": try_divide(
                margin, statistics.unpooled_standard_error(*count_columns)
            ),
        }
    )
    is_large_sample = col("cell.count") >= _MIN_CELL_COUNT
    test_results = pairs.withColumns(
        {
            "min_cell": col("cell.count"),
            "test_used": when(is_large_sample, "z_test").otherwise("fisher_exact"),
            "p_value": when(
                is_large_sample, 2 * statistics.normal_tail(col("z"))
            ).otherwise(statistics.fisher_exact(col("cell"))),
            "power_achieved": or_zero(statistics.normal_cdf(col("power_z"))),
        }
    )
    reported_p_value = when(col("p_value") < _MIN_REPORTED_P_VALUE, 0.0).otherwise(
        col("p_value")
    )
    return test_results.withColumn("p_value", reported_p_value).drop(
        "cell", "z", "power_z"
    )


def compute_verdicts(
    arm_counts: DataFrame, alpha: float = ALPHA, guardrail: float = OPT_OUT_GUARDRAIL
) -> DataFrame:
    """Return the `compute_significance` results with the opt-out guardrail check and `verdict`.

    The guardrail is checked first because excessive opt-outs disqualify a winning variant. A breach
    is only conclusive if the arm is large enough to expect five opt-outs at the threshold rate.
    """
    a_is_worse = col("a.opt_out_rate") >= col("b.opt_out_rate")
    guardrail_arm = col("guarded")
    is_breach = guardrail_arm["opt_out_rate"] > guardrail
    is_large_sample = col("min_cell") >= _MIN_CELL_COUNT
    is_significant = col("p_value") < alpha
    ci_low, ci_high = statistics.wilson_interval(
        guardrail_arm["opt_outs"], guardrail_arm["users_n"]
    )
    verdict = first_match(
        (
            is_breach
            & is_large_sample
            & (guardrail_arm["users_n"] * guardrail >= _MIN_CELL_COUNT),
            GUARDRAIL_VERDICT,
        ),
        (is_breach | ~is_large_sample, INSUFFICIENT_VERDICT),
        (is_significant & (col("conversion_lift") > 0), "B_wins"),
        (is_significant, "A_wins"),
        default="no_significant_difference",
    )
    return (
        compute_significance(arm_counts, alpha)
        .withColumn("guarded", when(a_is_worse, col("a")).otherwise(col("b")))
        .withColumns(
            {
                "guardrail_breach": is_breach,
                "guardrail_ci_low": ci_low,
                "guardrail_ci_high": ci_high,
                "verdict": verdict,
            }
        )
        .drop("guarded")
    )


def find_untestable_arms(arm_counts: DataFrame) -> DataFrame:
    """Return arms with invalid flags or no valid control, each with its rejection `reason`."""
    arms_without_control = arm_counts.filter(is_valid()).join(
        arm_counts.filter(is_valid_control()), EXPERIMENT, "left_anti"
    )
    return union_all(
        [
            arm_counts.filter(~is_valid()).withColumn(
                "reason", lit("invalid_flag_values")
            ),
            arms_without_control.withColumn("reason", lit("no_valid_control")),
        ]
    )


def ab_significance(
    spark: SparkSession,
    input_dir: str,
    arms_path: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each variant against control (Fisher's exact test for small samples) and report achieved power."""
    test_results = compute_significance(
        count_by_arm(read_arms(spark, input_dir, arms_path)), alpha
    )
    return test_results.select(
        *ARM_KEY, "min_cell", "test_used", "p_value", "power_achieved"
    )


def ab_test_verdicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arms_path: str | None = None,
    alpha: float = ALPHA,
    guardrail: float = OPT_OUT_GUARDRAIL,
) -> DataFrame:
    """Return a verdict for each comparison and publish the untestable arms."""
    arm_counts = materialize(count_by_arm(read_arms(spark, input_dir, arms_path)))
    Store(spark, output_dir).table("rejected/experiment_arms").publish(
        find_untestable_arms(arm_counts)
    )
    return compute_verdicts(arm_counts, alpha, guardrail).select(
        *ARM_KEY,
        "conversion_lift",
        "p_value",
        "power_achieved",
        "guardrail_breach",
        "guardrail_ci_low",
        "guardrail_ci_high",
        "verdict",
    )
