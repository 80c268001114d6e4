"""Multi-arm experiments, with multiple comparison corrections to control false positives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    row_number,
    sort_array,
    when,
)

from holdfast.experiments.arms import ARM_KEY, EXPERIMENT, count_by_arm, read_arms
from holdfast.experiments.verdicts import (
    ALPHA,
    GUARDRAIL_VERDICT,
    INSUFFICIENT_VERDICT,
    OPT_OUT_GUARDRAIL,
    compute_verdicts,
)
from holdfast.functions.values import first_match
from holdfast.sources.store import Store

_CORRECTIONS = [
    "comparisons_n",
    "p_rank",
    "bonferroni_significant",
    "holm_threshold",
    "holm_significant",
]


def with_corrections(arm_verdicts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add Bonferroni and Holm results and `corrected_verdict` to the output of `compute_verdicts`.

    Arms that fail the guardrail or sample size check are not `testable`: they get nulls and do
    not count toward the number of comparisons. Holm's step-down procedure stops at the first
    p-value above its threshold. The windows run on one row per arm, never on user-level rows.
    """
    is_testable = col("testable")
    p_value = col("p_value")
    family_window = Window.partitionBy(EXPERIMENT, "testable")
    p_value_window = family_window.orderBy("p_value", "arm")
    ranked = arm_verdicts.withColumn(
        "testable", ~col("verdict").isin(GUARDRAIL_VERDICT, INSUFFICIENT_VERDICT)
    ).withColumns(
        {
            "comparisons_n": when(
                is_testable, count("*").over(family_window).cast("int")
            ),
            "p_rank": when(is_testable, row_number().over(p_value_window)),
        }
    )
    holm_threshold = alpha / (col("comparisons_n") - col("p_rank") + 1)
    corrected = ranked.withColumns(
        {
            "bonferroni_significant": p_value < alpha / col("comparisons_n"),
            "holm_threshold": holm_threshold,
            "holm_significant": bool_and(p_value <= holm_threshold).over(
                p_value_window
            ),
        }
    )
    return corrected.withColumn(
        "corrected_verdict",
        first_match(
            (~is_testable, col("verdict")),
            (~col("holm_significant"), "no_significant_difference"),
            (col("conversion_lift") > 0, "B_wins"),
            default="A_wins",
        ),
    )


def compute_experiment_verdicts(arms: DataFrame) -> DataFrame:
    """Aggregate `with_corrections` output to one verdict per experiment. Winning arms are not ranked."""
    arm_verdict = col("corrected_verdict")
    winner_count = count_if(arm_verdict == "B_wins")
    experiment_verdict = first_match(
        (winner_count == 1, "single_arm_recommended"),
        (winner_count > 1, "multiple_arms_portfolio_candidates"),
        (bool_or(arm_verdict.isin("A_wins", GUARDRAIL_VERDICT)), "no_arm_recommended"),
        default="inconclusive",
    )
    return arms.groupBy(EXPERIMENT).agg(
        count("*").cast("int").alias("variants_n"),
        count_if("testable").cast("int").alias("testable_n"),
        sort_array(collect_list(when(arm_verdict == "B_wins", col("arm")))).alias(
            "winning_arms"
        ),
        experiment_verdict.alias("multi_verdict"),
    )


def multiple_comparisons(
    spark: SparkSession,
    input_dir: str,
    arms_path: str | None = None,
    alpha: float = ALPHA,
    guardrail: float = OPT_OUT_GUARDRAIL,
) -> DataFrame:
    """Apply Bonferroni and Holm corrections to each experiment's testable variants."""
    arm_verdicts = compute_verdicts(
        count_by_arm(read_arms(spark, input_dir, arms_path)), alpha, guardrail
    )
    return (
        with_corrections(arm_verdicts, alpha)
        .filter("testable")
        .select(*ARM_KEY, "p_value", *_CORRECTIONS)
    )


def multi_arm_verdicts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arms_path: str | None = None,
    alpha: float = ALPHA,
    guardrail: float = OPT_OUT_GUARDRAIL,
) -> DataFrame:
    """Publish each arm's result at its corrected threshold and return one verdict per experiment."""
    arm_verdicts = compute_verdicts(
        count_by_arm(read_arms(spark, input_dir, arms_path)), alpha, guardrail
    )
    arms = with_corrections(arm_verdicts, alpha).select(
        *ARM_KEY,
        "conversion_lift",
        "p_value",
        "verdict",
        "testable",
        *_CORRECTIONS,
        "corrected_verdict",
    )
    return compute_experiment_verdicts(
        Store(spark, output_dir).table("multi_arm_results").publish(arms)
    )
