"""Data quality checks for the feature matrix: missing values and month-over-month drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    rank,
    row_number,
    when,
)

from holdfast.columns import CUSTOMER, LABEL, SNAPSHOT
from holdfast.features.matrix import (
    build_enriched_history,
    feature_matrix,
    get_latest_feature_matrix,
    numeric_features,
)
from holdfast.functions.values import is_finite
from holdfast.operators.distributions import ks_between_sketches, quantile_sketch
from holdfast.operators.frames import (
    array_constant,
    explode_records,
    repartition_by_row_count,
)
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# At this sketch size, the estimated KS distance is within 0.012 of the exact value.
_SKETCH_POINTS = 125

# The summary sorts only the keys and a few narrow columns.
_SUMMARY_ROWS_PER_TASK = range(20_000, 250_000)


def compute_monthly_drift(matrix: DataFrame, ks_threshold: float) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov (KS) distance between consecutive snapshots.

    Only fixed-size sketches are shuffled, regardless of the matrix size. Values are rounded
    first so that floating-point error in otherwise equal sums is not reported as drift.
    """
    features = numeric_features(matrix)
    sketches = matrix.groupBy(SNAPSHOT).agg(
        count("*").alias("current_rows"),
        *[
            quantile_sketch(expr(f"rint(`{name}` * 1e6)"), _SKETCH_POINTS).alias(name)
            for name in features
        ],
    )
    per_feature = explode_records(
        {"feature": name, "sketch": col(name)} for name in features
    )
    feature_window = Window.partitionBy("feature").orderBy(SNAPSHOT)
    sketch_pairs = sketches.select(SNAPSHOT, "current_rows", per_feature).withColumns(
        {
            "previous_rows": lag("current_rows").over(feature_window),
            "previous_sketch": lag("sketch").over(feature_window),
        }
    )
    ks_distance = ks_between_sketches(col("previous_sketch"), col("sketch"))
    return (
        sketch_pairs.filter(col("previous_rows").isNotNull())
        .select(
            SNAPSHOT,
            "feature",
            "previous_rows",
            "current_rows",
            ks_distance.alias("ks_estimate"),
        )
        .withColumn("triggered", col("ks_estimate") > ks_threshold)
    )


def approx_feature_drift(
    spark: SparkSession, input_dir: str, ks_threshold: float = 0.15
) -> DataFrame:
    """Check every numeric feature in the matrix for month-over-month drift."""
    return compute_monthly_drift(
        feature_matrix(build_enriched_history(Tables(spark, input_dir))), ks_threshold
    )


def summarize_matrix(matrix: DataFrame) -> DataFrame:
    """Return a one-row summary of the matrix's size, snapshot range, duplicate keys and label balance.

    Distinct customers and keys are counted by flagging their first occurrence, so no task has to
    hold all distinct values in memory.
    """
    customer_window = Window.partitionBy(CUSTOMER).orderBy(SNAPSHOT)
    row_num = when(isnotnull(CUSTOMER), row_number().over(customer_window))
    flagged = repartition_by_row_count(
        matrix, [CUSTOMER], matrix.count(), _SUMMARY_ROWS_PER_TASK
    ).withColumns(
        {
            "new_customer": row_num == 1,
            "new_key": isnotnull(SNAPSHOT) & (row_num == rank().over(customer_window)),
        }
    )
    return flagged.agg(
        count("*").alias("rows_n"),
        lit(len(matrix.columns)).alias("columns_n"),
        count_if("new_customer").alias("customers_n"),
        count_distinct(SNAPSHOT).alias("snapshots_n"),
        F.min(SNAPSHOT).alias("first_snapshot"),
        F.max(SNAPSHOT).alias("last_snapshot"),
        (count("*") - count_if("new_key")).alias("duplicate_keys"),
        avg(LABEL).alias("churn_rate"),
        avg("adaptive_horizon_days").alias("avg_adaptive_horizon_days"),
        avg("is_repeat_customer").alias("repeat_customer_share"),
        avg(isnull("customer_state").cast("int")).alias("missing_state_rate"),
    )


def profile_features(matrix: DataFrame) -> DataFrame:
    """Compute the missing rate, zero rate, min, mean and max of each numeric feature."""
    features = numeric_features(matrix)
    # Explode by position: pairing each value with its name would generate a method too long for the JVM to compile.
    values = array(*[col(name).cast("double") for name in features])
    finite_value = when(is_finite("value"), col("value"))
    return (
        matrix.select(posexplode(values).alias("feature", "value"))
        .groupBy("feature")
        .agg(
            count("*").alias("rows_n"),
            (1 - count(finite_value) / count("*")).alias("missing_rate"),
            (count_if(finite_value == 0) / count("*")).alias("zero_rate"),
            F.min(finite_value).alias("min_value"),
            avg(finite_value).alias("mean_value"),
            F.max(finite_value).alias("max_value"),
        )
        .withColumn("feature", get(array_constant(features, "string"), col("feature")))
    )


def feature_matrix_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Profile each feature of the matrix before training, and publish the matrix's summary."""
    store = Store(spark, output_dir)
    matrix = get_latest_feature_matrix(Tables(spark, input_dir), store, run_date)
    store.table("feature_matrix_summary", run_date, "json").publish(
        summarize_matrix(matrix)
    )
    return profile_features(matrix)
