"""Per-arm counts, rates and sample size planning for experiments.

Only the count aggregation reads user-level rows, and it aggregates map-side before the shuffle.
All statistics then run on one row per arm, regardless of experiment size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, isnotnull, lit, when

from holdfast.errors import ConfigurationError
from holdfast.functions.statistics import required_sample_size, wilson_interval
from holdfast.functions.values import or_false
from holdfast.sources.tables import Tables, read_parquet, require_columns

EXPERIMENT = "experiment_id"
ARM_KEY = [EXPERIMENT, "arm"]
CONTROL = "control"

# Minimum detectable effects (MDE) for sample size planning, in percentage points.
DETECTABLE_LIFTS = (1, 2, 3, 5)

_FLAGS = ("converted", "opt_out")


def read_arms(
    spark: SparkSession, input_dir: str, arms_path: str | None = None
) -> DataFrame:
    """Read arm data (one row per user) from the input directory or a `.csv` or `.parquet` path."""
    path = arms_path or Tables(spark, input_dir).path("experiment_arms")
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix == "csv":
        users = spark.read.csv(path, header=True)
    elif suffix == "parquet":
        users = read_parquet(spark, path)
    else:
        raise ConfigurationError(f"arms must be a .csv or .parquet path, not {path}")
    require_columns(users, [*ARM_KEY, *_FLAGS], "the table of experiment arms")
    return users


def count_by_arm(users: DataFrame) -> DataFrame:
    """Count users, conversions and opt-outs per arm.

    Null flags are treated as 0. Values other than 0 or 1 are counted as invalid.
    """

    def parse_flag(flag: str) -> Column:
        column = col(flag)
        return coalesce(
            column.try_cast("double"), column.try_cast("boolean").cast("double")
        )

    def is_invalid(flag: str) -> Column:
        return isnotnull(flag) & ~or_false(parse_flag(flag).isin(0, 1))

    return users.groupBy(ARM_KEY).agg(
        F.count("*").alias("users_n"),
        count_if(is_invalid("converted") | is_invalid("opt_out")).alias("invalid_rows"),
        count_if(parse_flag("converted") == 1).alias("conversions"),
        count_if(parse_flag("opt_out") == 1).alias("opt_outs"),
    )


def is_valid() -> Column:
    return col("invalid_rows") == 0


def is_valid_control() -> Column:
    return is_valid() & (col("arm") == CONTROL)


def arm_rates(
    spark: SparkSession, input_dir: str, arms_path: str | None = None
) -> DataFrame:
    """Compute per-arm conversion and opt-out rates with 95% Wilson intervals (null for invalid arms)."""
    user_count = col("users_n")
    measures = {"conversion": col("conversions"), "opt_out": col("opt_outs")}
    rates = {
        f"{measure}_rate": count / user_count for measure, count in measures.items()
    }
    for measure, count in measures.items():
        rates[f"{measure}_ci_low"], rates[f"{measure}_ci_high"] = wilson_interval(
            count, user_count
        )
    arm_counts = count_by_arm(read_arms(spark, input_dir, arms_path))
    return arm_counts.withColumns(
        {name: when(is_valid(), rate) for name, rate in rates.items()}
    )


def sample_size_plan(
    spark: SparkSession,
    input_dir: str,
    arms_path: str | None = None,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the per-arm sample size each experiment needs to detect a lift over its control rate."""
    user_count = col("users_n")
    mde_points = col("mde_points")
    baseline_rate = col("conversions") / user_count
    is_feasible = 100 * col("conversions") + mde_points * user_count <= 100 * user_count
    required_n = when(
        is_feasible, required_sample_size(baseline_rate, mde_points / 100, alpha, power)
    )
    return (
        count_by_arm(read_arms(spark, input_dir, arms_path))
        .filter(is_valid_control())
        .withColumn("mde_points", explode(lit(list(DETECTABLE_LIFTS))))
        .select(
            EXPERIMENT,
            mde_points,
            user_count.alias("control_n"),
            baseline_rate.alias("baseline_rate"),
            required_n.alias("required_n"),
            (user_count >= required_n).alias("large_enough"),
        )
    )
