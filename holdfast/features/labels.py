"""Churn labels with a horizon adapted to each customer's purchase cadence.

A fixed horizon mislabels infrequent but loyal buyers as churned. Instead, a customer is churned
at a snapshot if they do not buy again within a multiple of their own median gap between orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
)

from holdfast.columns import CUSTOMER, CUSTOMER_SNAPSHOT, LABEL, PURCHASED_AT, SNAPSHOT
from holdfast.features.history import Measures, OrderHistory
from holdfast.functions.time import MICROS_PER_DAY, midnight
from holdfast.functions.values import to_indicator, or_zero
from holdfast.operators.frames import constant_frame, explode_records
from holdfast.orders.layer import purchases
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

LABEL_COLUMNS = [
    "total_orders",
    "tenure_days",
    "recency_days",
    "median_gap_days",
    "adaptive_horizon_days",
    LABEL,
]


def _days_since(timestamp_column: str) -> Column:
    return datediff(SNAPSHOT, col(timestamp_column).cast("date"))


@dataclass(frozen=True)
class ChurnDefinition:
    """Eligibility rules and repurchase horizon. Methods return column expressions over snapshots."""

    min_orders: int
    min_tenure_days: int
    gap_multiplier: float
    min_horizon_days: int
    max_horizon_days: int

    def is_eligible(self) -> Column:
        has_min_orders = col("total_orders") >= self.min_orders
        return has_min_orders & (_days_since("first_purchase") >= self.min_tenure_days)

    def horizon_days(self) -> Column:
        """Return the horizon in days, rounded half to even. Customers with no purchase gap get the minimum."""
        days = bround(col("median_gap_micros") * self.gap_multiplier / MICROS_PER_DAY)
        lower_bounded_days = greatest(days, lit(self.min_horizon_days))
        return least(lower_bounded_days, lit(self.max_horizon_days)).cast("int")

    def label(self) -> Column:
        horizon_end = midnight(date_add(SNAPSHOT, self.horizon_days()))
        return 1 - to_indicator(col("next_purchase") <= horizon_end)


# Candidate definitions: minimum orders, minimum tenure, gap multiplier, horizon bounds.
CHURN_VARIANTS = {
    "V2A": ChurnDefinition(2, 90, 1.5, 90, 180),
    "V2B": ChurnDefinition(3, 120, 1.5, 90, 180),
    "V2C": ChurnDefinition(2, 90, 1.25, 75, 150),
    "V2D": ChurnDefinition(3, 120, 1.25, 75, 150),
}
STANDARD_CHURN = CHURN_VARIANTS["V2C"]


def load_purchase_history(tables: Tables) -> OrderHistory:
    """Load only the columns needed for labelling: order ID, customer and purchase timestamp."""
    return OrderHistory(purchases(tables).select("order_id", CUSTOMER, PURCHASED_AT))


def build_labelled_snapshots(
    history: OrderHistory,
    definition: ChurnDefinition = STANDARD_CHURN,
    measures: Measures = Measures(),
) -> DataFrame:
    """Return the eligible rows of `OrderHistory.snapshots` with the `LABEL_COLUMNS`."""
    months = history.months(definition.max_horizon_days)
    return with_labels(
        history.snapshots(months, definition.min_orders, measures), definition
    )


def with_labels(snapshots: DataFrame, definition: ChurnDefinition) -> DataFrame:
    """Filter snapshots to the rows eligible under `definition` and add the `LABEL_COLUMNS`."""
    return snapshots.filter(definition.is_eligible()).withColumns(
        {
            "tenure_days": _days_since("first_purchase"),
            "recency_days": _days_since("last_purchase"),
            "median_gap_days": col("median_gap_micros") / MICROS_PER_DAY,
            "adaptive_horizon_days": definition.horizon_days(),
            LABEL: definition.label(),
        }
    )


def churn_labels(
    spark: SparkSession, input_dir: str, definition: ChurnDefinition = STANDARD_CHURN
) -> DataFrame:
    """Label each eligible customer at every monthly snapshot as churned or not."""
    history = load_purchase_history(Tables(spark, input_dir))
    return build_labelled_snapshots(history, definition).select(
        *CUSTOMER_SNAPSHOT, *LABEL_COLUMNS
    )


def label_rate_by_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the labelled population per snapshot: size, churn rate, recency and horizon."""
    return (
        churn_labels(spark, input_dir)
        .groupBy(SNAPSHOT)
        .agg(
            count("*").alias("customers_n"),
            F.sum(LABEL).alias("churned_n"),
            avg(LABEL).alias("churn_rate"),
            avg("recency_days").alias("avg_recency_days"),
            avg("adaptive_horizon_days").alias("avg_adaptive_horizon_days"),
        )
    )


def snapshot_calendar(
    spark: SparkSession, input_dir: str, definition: ChurnDefinition = STANDARD_CHURN
) -> DataFrame:
    """List the available snapshots with the number of buyers that pass each eligibility rule."""
    history = load_purchase_history(Tables(spark, input_dir))
    snapshots = history.snapshots(
        history.months(definition.max_horizon_days), min_orders=1
    )
    return snapshots.groupBy(SNAPSHOT).agg(
        datediff(SNAPSHOT, lit(history.first_day)).alias("history_days"),
        datediff(lit(history.last_day), SNAPSHOT).alias("follow_up_days"),
        count("*").alias("buyers_n"),
        count_if(col("total_orders") >= definition.min_orders).alias("repeat_buyers_n"),
        count_if(definition.is_eligible()).alias("eligible_n"),
    )


def compare_definitions(
    history: OrderHistory, variants: Mapping[str, ChurnDefinition]
) -> DataFrame:
    """Compute each definition's population size and label prevalence in one pass over the orders."""
    shortest_max_horizon = min(
        variant.max_horizon_days for variant in variants.values()
    )
    min_orders = min(variant.min_orders for variant in variants.values())
    snapshots = history.snapshots(history.months(shortest_max_horizon), min_orders)
    variant_labels = explode_records(
        {
            "variant_name": name,
            "counts": variant.is_eligible()
            & (col("month") < history.months(variant.max_horizon_days).stop),
            "horizon_days": variant.horizon_days(),
            LABEL: variant.label(),
        }
        for name, variant in variants.items()
    )
    per_customer = (
        snapshots.select(CUSTOMER, variant_labels)
        .filter("counts")
        .groupBy(CUSTOMER, "variant_name")
        .agg(
            count("*").alias("rows_n"),
            F.sum(LABEL).alias("churned"),
            F.sum("horizon_days").alias("horizon_days"),
        )
    )
    # Customers never lose eligibility, so the earliest eligible one appears in every non-empty snapshot.
    count_aggs = {
        "eligible_rows": F.sum("rows_n"),
        "eligible_customers": count("*"),
        "snapshot_count": F.max("rows_n"),
    }
    variant_stats = per_customer.groupBy("variant_name").agg(
        *[aggregate.alias(name) for name, aggregate in count_aggs.items()],
        (F.sum("churned") / F.sum("rows_n")).alias("label_prevalence"),
        (F.sum("horizon_days") / F.sum("rows_n")).alias("avg_horizon_days"),
    )
    variant_names = constant_frame(
        snapshots.sparkSession, [{"variant_name": name} for name in variants]
    )
    return variant_names.join(
        broadcast(variant_stats), "variant_name", "left"
    ).withColumns({name: or_zero(name) for name in count_aggs})


def label_variant_benchmark(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compare the four churn definitions by size and prevalence, and publish the result as CSV."""
    comparison = compare_definitions(
        load_purchase_history(Tables(spark, input_dir)), CHURN_VARIANTS
    )
    return Store(spark, output_dir).report(
        "label_variants", comparison, run_date, "csv"
    )
