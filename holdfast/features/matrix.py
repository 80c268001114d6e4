"""Build the feature matrix, with one row per eligible customer and monthly snapshot.

Features are point-in-time correct: they only use orders up to midnight on the snapshot date.
Only `churn_label` uses later data, and its source columns are excluded from the matrix.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from holdfast.columns import CUSTOMER_SNAPSHOT, LABEL, PURCHASED_AT, SNAPSHOT
from holdfast.features.history import Measures, OrderHistory
from holdfast.features.labels import (
    STANDARD_CHURN,
    ChurnDefinition,
    build_labelled_snapshots,
    with_labels,
)
from holdfast.functions.time import MICROS_PER_DAY, days_between, plus_days
from holdfast.functions.values import to_indicator, or_zero, ratio_or_zero
from holdfast.operators.frames import explode_records
from holdfast.orders.cadence import TRAILING_WINDOWS
from holdfast.orders.layer import PAYMENT_METHODS, order_layer, materialize_purchases
from holdfast.runs import (
    DEFAULT_MODEL_VERSION,
    DEFAULT_RUN_DATE,
    with_lineage,
    drop_lineage,
)
from holdfast.session import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

FEATURE_MATRIX = "feature_matrix"

# Maps each lifetime feature to the order-layer column it sums.
_LIFETIME_SUMS = {
    "delivered_orders": "delivered_flag",
    "total_items": "items_n",
    "total_payment_value": "total_payment_value",
    "total_item_price": "total_item_price",
    "total_freight_value": "total_freight_value",
    "distinct_products_total": "distinct_products_n",
    "distinct_categories_total": "distinct_categories_n",
    **{f"{method}_value_total": f"{method}_value" for method in PAYMENT_METHODS},
}

LIFETIME_FEATURES = [
    "customer_state",
    *_LIFETIME_SUMS,
    "avg_order_value",
    "avg_review_score",
    "max_installments",
    "distinct_payment_types",
    "late_delivery_rate_total",
    "mean_gap_days",
    "std_gap_days",
]

# Unreviewed orders have a review score of 0 in the order layer, which is included in the averages.
TRAILING_MEASURES = {
    "orders": "count(*)",
    "delivered_orders": "sum(delivered_flag)",
    "items": "sum(items_n)",
    "revenue": "sum(total_payment_value)",
    "avg_order_value": "avg(total_payment_value)",
    "avg_review_score": "avg(avg_review_score)",
    "distinct_products": "sum(distinct_products_n)",
    "distinct_categories": "sum(distinct_categories_n)",
    **{f"{method}_value": f"sum({method}_value)" for method in PAYMENT_METHODS},
    "late_delivery_rate": "avg(int(delivery_delay_days > 0))",
}


def build_enriched_orders(
    tables: Tables, purchases: DataFrame | None = None
) -> DataFrame:
    """Build the order layer with the columns needed to compute features."""
    return order_layer(tables, purchases).drop("distinct_sellers_n")


def build_enriched_history(
    tables: Tables, orders: DataFrame | None = None
) -> OrderHistory:
    """Build the enriched order history. Pass `orders` to reuse stored `build_enriched_orders` output."""
    if orders is not None:
        return OrderHistory(orders, purchases=orders)
    purchases = materialize_purchases(tables)
    return OrderHistory(build_enriched_orders(tables, purchases), purchases=purchases)


def build_snapshot_features(
    history: OrderHistory,
    definition: ChurnDefinition = STANDARD_CHURN,
    windows: tuple[int, ...] = TRAILING_WINDOWS,
) -> DataFrame:
    """Build labelled snapshots with `LIFETIME_FEATURES` and per-window `TRAILING_MEASURES`."""
    lifetime_aggs = {
        **{name: (F.sum, column) for name, column in _LIFETIME_SUMS.items()},
        "review_score_total": (F.sum, "avg_review_score"),
        "late_orders": (F.sum, to_indicator(col("delivery_delay_days") > 0)),
        "max_installments": (F.max, "max_installments"),
        "distinct_payment_types": (F.max, "payment_types_n"),
    }
    measures = Measures(
        lifetime_aggs, TRAILING_MEASURES, windows, latest=["customer_state"]
    )
    snapshots = build_labelled_snapshots(history, definition, measures)
    order_count = col("total_orders")
    return snapshots.withColumns(
        {
            "avg_order_value": col("total_payment_value") / order_count,
            "avg_review_score": col("review_score_total") / order_count,
            "late_delivery_rate_total": col("late_orders") / order_count,
            "mean_gap_days": ratio_or_zero(
                days_between("first_purchase", "last_purchase"), order_count - 1
            ),
            "std_gap_days": or_zero(col("std_gap_micros") / MICROS_PER_DAY),
        }
    )


def feature_matrix(
    history: OrderHistory, definition: ChurnDefinition = STANDARD_CHURN
) -> DataFrame:
    """Build the matrix of keys, cadence, lifetime and trailing features, momentum ratios, shares and label."""
    return _select_matrix_columns(build_snapshot_features(history, definition))


def build_feature_matrices(
    history: OrderHistory, definitions: Mapping[str, ChurnDefinition]
) -> dict[str, DataFrame]:
    """Build a feature matrix for each churn definition in a single pass over the orders.

    Definitions only affect row filtering and labelling, so features are computed once for all
    rows that are eligible under any definition.
    """
    min_bounds = {
        bound: min(getattr(definition, bound) for definition in definitions.values())
        for bound in ("min_orders", "min_tenure_days", "max_horizon_days")
    }
    snapshots = materialize(
        build_snapshot_features(history, replace(STANDARD_CHURN, **min_bounds))
    )

    def build_matrix(definition: ChurnDefinition) -> DataFrame:
        has_full_horizon = (
            col("month") < history.months(definition.max_horizon_days).stop
        )
        return _select_matrix_columns(
            with_labels(snapshots.filter(has_full_horizon), definition)
        )

    return {name: build_matrix(definition) for name, definition in definitions.items()}


def _select_matrix_columns(snapshots: DataFrame) -> DataFrame:
    ratios = {
        "orders_30_to_90_ratio": ("orders_30d", "orders_90d"),
        "revenue_30_to_90_ratio": ("revenue_30d", "revenue_90d"),
        "orders_90d_share": ("orders_90d", "total_orders"),
        "delivered_order_share": ("delivered_orders", "total_orders"),
        **{
            f"{method}_share_total": (f"{method}_value_total", "total_payment_value")
            for method in PAYMENT_METHODS
        },
    }
    return snapshots.select(
        *CUSTOMER_SNAPSHOT,
        "total_orders",
        "tenure_days",
        "recency_days",
        or_zero("median_gap_days").alias("median_gap_days"),
        "adaptive_horizon_days",
        *LIFETIME_FEATURES,
        *[f"{name}_{days}d" for days in TRAILING_WINDOWS for name in TRAILING_MEASURES],
        *[
            ratio_or_zero(numerator, denominator).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ],
        to_indicator(col("total_orders") > 1).alias("is_repeat_customer"),
        *[
            to_indicator(col(f"orders_{days}d") > 0).alias(f"active_last_{days}d")
            for days in (30, 60)
        ],
        LABEL,
    )


def numeric_features(matrix: DataFrame) -> list[str]:
    """Return the names of the numeric model inputs, excluding IDs, dates and the label."""
    return [
        field.name
        for field in matrix.schema
        if isinstance(field.dataType, NumericType) and field.name != LABEL
    ]


def publish_feature_matrix(
    tables: Tables,
    store: Store,
    run_date: date,
    model_version: str = DEFAULT_MODEL_VERSION,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Write the matrix with each file sorted by snapshot, enabling page skipping when reading one split."""
    matrix = with_lineage(
        feature_matrix(build_enriched_history(tables, orders)), run_date, model_version
    )
    return drop_lineage(
        store.table(FEATURE_MATRIX, run_date).publish(
            matrix.sortWithinPartitions(SNAPSHOT)
        )
    )


def get_or_build_feature_matrix(
    tables: Tables, store: Store, run_date: date
) -> DataFrame:
    """Return the matrix for exactly `run_date`, building and publishing it if it is missing."""
    table = store.table(FEATURE_MATRIX, run_date)
    return (
        drop_lineage(table.read())
        if table.exists()
        else publish_feature_matrix(tables, store, run_date)
    )


def get_latest_feature_matrix(
    tables: Tables, store: Store, run_date: date
) -> DataFrame:
    """Return the latest matrix published on or before `run_date`, building one if none exists."""
    published_dates = [
        day for day in store.run_dates(FEATURE_MATRIX) if day <= run_date
    ]
    return get_or_build_feature_matrix(
        tables, store, max(published_dates, default=run_date)
    )


def build_current_features(
    tables: Tables, as_of_date: date, orders: DataFrame | None = None
) -> DataFrame:
    """Build unlabelled features for all customers eligible at the start of `as_of_date`.

    Snapshots are taken on the first of the month. No feature depends on the calendar, so order
    timestamps are shifted back to align `as_of_date` with the start of its month.
    See `build_enriched_history` for `orders`.
    """
    if orders is None:
        orders = materialize(build_enriched_orders(tables))
    shifted_orders = orders.withColumn(
        PURCHASED_AT, plus_days(PURCHASED_AT, 1 - as_of_date.day)
    )
    features = feature_matrix(
        OrderHistory(shifted_orders, purchases=shifted_orders, only_month=as_of_date)
    )
    return features.withColumn(SNAPSHOT, lit(as_of_date)).drop(LABEL)


def churn_feature_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the modelling table of 86 numeric features and publish it under the run date."""
    return publish_feature_matrix(
        Tables(spark, input_dir), Store(spark, output_dir), run_date
    )


def snapshot_lifetime_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each eligible customer's lifetime measures as of each snapshot."""
    features = build_snapshot_features(
        build_enriched_history(Tables(spark, input_dir)), windows=()
    )
    return features.select(*CUSTOMER_SNAPSHOT, *LIFETIME_FEATURES)


def snapshot_window_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the trailing measures, one row per eligible customer, snapshot and window."""
    per_window = explode_records(
        {
            "window_days": days,
            **{name: col(f"{name}_{days}d") for name in TRAILING_MEASURES},
        }
        for days in TRAILING_WINDOWS
    )
    measures = Measures(trailing=TRAILING_MEASURES, windows=TRAILING_WINDOWS)
    snapshots = build_labelled_snapshots(
        build_enriched_history(Tables(spark, input_dir)), measures=measures
    )
    return snapshots.select(*CUSTOMER_SNAPSHOT, per_window)
