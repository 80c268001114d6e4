"""Purchase activity over time: monthly totals, approximate distinct customer counts and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from holdfast.columns import CUSTOMER, PURCHASED_AT
from holdfast.functions.time import month_from_number, month_number, month_start
from holdfast.operators.frames import scalar_aggregate
from holdfast.orders.layer import purchases, with_order_value
from holdfast.session import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# 2**15 registers give a standard error of 0.6% and take 16 kB per month.
_SKETCH_PRECISION = 15


def monthly_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, active customers and revenue by month, including orders from unknown customers."""
    tables = Tables(spark, input_dir)
    orders = (
        tables["shop_orders"]
        .filter(col(PURCHASED_AT).isNotNull())
        .join(tables["shop_customers"], "customer_id", "left")
    )
    return (
        with_order_value(orders, tables["order_payments"])
        .groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(
            count("*").alias("orders_n"),
            count_distinct(CUSTOMER).alias("active_customers_n"),
            F.sum("order_value").alias("revenue_total"),
        )
        .withColumn(
            "revenue_per_active_customer",
            try_divide("revenue_total", "active_customers_n"),
        )
    )


def approx_active_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct customer counts.

    Orders are aggregated once, into one HyperLogLog sketch per month; estimates for longer
    periods come from unions of those sketches.
    """
    monthly_sketches = materialize(
        purchases(Tables(spark, input_dir))
        .groupBy(month_number(month_start(PURCHASED_AT)).alias("month"))
        .agg(
            count("*").alias("orders_n"),
            hll_sketch_agg(xxhash64(CUSTOMER), _SKETCH_PRECISION).alias("sketch"),
        )
    )
    exploded_sketches = monthly_sketches.withColumn(
        "last_month", scalar_aggregate(monthly_sketches, F.max("month"))
    ).withColumn("report_month", explode(sequence("month", "last_month")))
    month_offset = col("report_month") - col("month")

    def estimate_distinct(condition):
        return hll_sketch_estimate(hll_union_agg(when(condition, col("sketch"))))

    return (
        exploded_sketches.groupBy(
            month_from_number("report_month").alias("purchase_month")
        )
        .agg(
            F.sum(when(month_offset == 0, col("orders_n"))).alias("orders_n"),
            estimate_distinct(month_offset == 0).alias("active_customers"),
            estimate_distinct(month_offset < 3).alias("active_customers_3m"),
            estimate_distinct(month_offset >= 0).alias("customers_to_date"),
        )
        .filter(col("orders_n").isNotNull())
    )


def cohorts(orders: DataFrame) -> DataFrame:
    """Compute active customers and retention rate by first-purchase month and months elapsed."""
    customer_months = orders.select(
        CUSTOMER, month_start(PURCHASED_AT).alias("month")
    ).distinct()
    # Deduplication leaves at most one row per customer and month, so window partitions stay small.
    with_cohort = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER))
    )
    cohort_index = month_number("month") - month_number("cohort_month")
    counts = with_cohort.groupBy(
        "cohort_month", cohort_index.alias("cohort_index")
    ).agg(count("*").alias("customers_n"))
    cohort_size = F.max("customers_n").over(Window.partitionBy("cohort_month"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention_rate": col("customers_n") / cohort_size}
    )


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Pivot the output of `cohorts` to one row per cohort and one retention rate column per index."""
    return (
        retention.groupBy("cohort_month")
        .pivot("cohort_index")
        .agg(first("retention_rate"))
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for each cohort and publish it as a matrix."""
    retention = materialize(cohorts(purchases(Tables(spark, input_dir))))
    Store(spark, output_dir).table("cohort_matrix").publish(cohort_matrix(retention))
    return retention
