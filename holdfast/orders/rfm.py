"""Recency, frequency and monetary (RFM) quartiles of the customer base.

Quartiles contain equal numbers of customers. Ties are broken by customer ID so that bands
are deterministic; most customers tie on frequency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, first, lit

from holdfast.columns import CUSTOMER
from holdfast.functions.time import whole_days_between
from holdfast.functions.values import first_match, to_indicator, or_zero
from holdfast.operators.frames import constant_frame, melt
from holdfast.operators.ordered import quartile_of, with_running_aggregates
from holdfast.orders.customers import INACTIVITY_DAYS, analysis_end, purchase_totals
from holdfast.session import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# Band labels from the lowest quartile to the highest.
RECENCY_BANDS = ("Most recent", "Recent", "Stale", "Most stale")
FREQUENCY_BANDS = (
    "Low frequency",
    "Mid-low frequency",
    "Mid-high frequency",
    "High frequency",
)
MONETARY_BANDS = ("Low value", "Mid-low value", "Mid-high value", "High value")

_ACTIVITY_BANDS = {
    "recency_band": ("recency_days", RECENCY_BANDS),
    "frequency_band": ("orders_n", FREQUENCY_BANDS),
}


def rfm_measures(tables: Tables) -> DataFrame:
    """Return `recency_days`, `churn_90d_flag`, `orders_n` and total spend for each customer."""
    recency_days = whole_days_between("last_purchase", analysis_end(tables))
    return purchase_totals(tables).select(
        CUSTOMER,
        recency_days.alias("recency_days"),
        to_indicator(recency_days >= INACTIVITY_DAYS).alias("churn_90d_flag"),
        "orders_n",
        "total_value",
        F.round("total_value", 2).alias("monetary_value"),
    )


def with_bands(
    customers: DataFrame, band_specs: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Add a band column for each `name: (measure, four quartile labels)` in `band_specs`.

    A single sort of narrow rows finds the lower bound (value, customer ID) of each quartile for
    all measures. Bands are then assigned by comparing each customer with those bounds.
    """
    customers, one = materialize(customers), lit(1)
    melted = melt(
        customers,
        [CUSTOMER],
        [measure for measure, _ in band_specs.values()],
        "measure",
    )
    ranked = with_running_aggregates(
        melted,
        ["measure"],
        ["value", CUSTOMER],
        sums={"position": one},
        totals={"size": one},
    )
    quartile, prev_quartile = (
        quartile_of(col("position") - offset, col("size")) for offset in (0, 1)
    )
    lower_bounds = sorted(
        ranked.filter(quartile > prev_quartile)
        .select("measure", quartile, "value", CUSTOMER)
        .collect()
    )

    def assign_band(measure: str, labels: Sequence[str]) -> Column:
        value = col(measure)
        cases = [
            (
                (value > bound_value)
                | ((value == bound_value) & (col(CUSTOMER) >= bound_customer)),
                labels[bound_quartile - 1],
            )
            for bound_measure, bound_quartile, bound_value, bound_customer in reversed(
                lower_bounds
            )
            if bound_measure == measure
        ]
        return first_match(*cases, default=labels[0])

    return customers.withColumns(
        {name: assign_band(*spec) for name, spec in band_specs.items()}
    )


def rfm_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each customer to recency, frequency and monetary quartiles and flag inactivity."""
    customers = rfm_measures(Tables(spark, input_dir)).drop("total_value")
    return with_bands(
        customers,
        {**_ACTIVITY_BANDS, "monetary_band": ("monetary_value", MONETARY_BANDS)},
    )


def churn_heatmap(segments: DataFrame) -> DataFrame:
    """Pivot segment churn rates, with frequency bands as rows and recency bands as columns."""
    return (
        segments.groupBy("frequency_band")
        .pivot("recency_band", list(RECENCY_BANDS))
        .agg(first("churn_rate"))
    )


def rfm_segment_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize churn rate and monetary value for all 16 recency-frequency segments."""
    segment_keys = ["recency_band", "frequency_band"]
    segment_stats = (
        with_bands(
            rfm_measures(Tables(spark, input_dir)).drop("monetary_value"),
            _ACTIVITY_BANDS,
        )
        .groupBy(segment_keys)
        .agg(
            count("*").alias("customers_n"),
            avg("churn_90d_flag").alias("churn_rate"),
            avg("total_value").alias("avg_monetary_value"),
        )
    )
    segment_grid = constant_frame(
        spark,
        [
            {"recency_band": recency, "frequency_band": frequency}
            for recency in RECENCY_BANDS
            for frequency in FREQUENCY_BANDS
        ],
    )
    segments = materialize(
        segment_grid.join(broadcast(segment_stats), segment_keys, "left").withColumn(
            "customers_n", or_zero("customers_n")
        )
    )
    Store(spark, output_dir).table("rfm_churn_table").publish(churn_heatmap(segments))
    return segments
