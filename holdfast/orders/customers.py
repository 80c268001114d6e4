"""The customer base table (one row per unique customer) and its summary statistics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    struct,
    try_divide,
    when,
)

from holdfast.columns import CUSTOMER, PURCHASED_AT
from holdfast.functions.time import whole_days_between
from holdfast.functions.values import or_zero
from holdfast.operators.distributions import histograms
from holdfast.operators.frames import scalar_aggregate, merge_single_rows
from holdfast.operators.percentiles import percentile_columns
from holdfast.orders.layer import (
    is_delivered,
    item_totals,
    payment_totals,
    review_totals,
    purchases_with_value,
    with_order_value,
)
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.session import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

# Days without a purchase after which a customer counts as churned under the naive definition.
INACTIVITY_DAYS = 90


def analysis_end(tables: Tables) -> Column:
    """Return the latest purchase timestamp across all orders, including those from unknown customers."""
    return scalar_aggregate(tables["shop_orders"], F.max(PURCHASED_AT))


def purchase_totals(tables: Tables) -> DataFrame:
    """Return `orders_n`, `total_value` and `last_purchase` for each customer with a purchase."""
    return (
        purchases_with_value(tables)
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("orders_n"),
            F.sum("order_value").alias("total_value"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def customer_base(tables: Tables) -> DataFrame:
    """Aggregate orders to one row per customer, including orders with a null purchase timestamp."""
    orders = (
        tables["shop_orders"]
        .join(tables["shop_customers"], "customer_id")
        .join(item_totals(tables["order_items"]), "order_id", "left")
        .join(payment_totals(tables["order_payments"]), "order_id", "left")
        .join(review_totals(tables["order_reviews"]), "order_id", "left")
    )
    state_sort_key = when(isnotnull("customer_state"), struct(PURCHASED_AT, "order_id"))
    amount_cols = ("total_payment_value", "total_item_price", "total_freight_value")
    customers = orders.groupBy(CUSTOMER).agg(
        max_by("customer_state", state_sort_key).alias("customer_state"),
        F.min(PURCHASED_AT).alias("first_purchase_timestamp"),
        F.max(PURCHASED_AT).alias("last_purchase_timestamp"),
        count("*").alias("orders_n"),
        count_if(is_delivered()).alias("delivered_orders_n"),
        or_zero(F.sum("items_n")).alias("total_items_n"),
        *[or_zero(F.sum(name)).alias(name) for name in amount_cols],
        avg("avg_review_score").alias("avg_review_score"),
        F.max("max_installments").alias("max_installments"),
    )
    lifetime_days = whole_days_between(
        "first_purchase_timestamp", "last_purchase_timestamp"
    )
    return customers.withColumns(
        {
            "customer_lifetime_days": lifetime_days,
            "avg_order_value": col("total_payment_value") / col("orders_n"),
            "avg_items_per_order": col("total_items_n") / col("orders_n"),
        }
    )


def customer_base_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the customer base from the order tables and publish it under the run date."""
    base = customer_base(Tables(spark, input_dir))
    return Store(spark, output_dir).table("customer_base", run_date).publish(base)


def customer_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a single-row summary of the customer base and its naive 90-day churn."""
    tables = Tables(spark, input_dir)
    orders = tables["shop_orders"].join(tables["shop_customers"], "customer_id")
    customers = materialize(
        with_order_value(orders, tables["order_payments"])
        .join(review_totals(tables["order_reviews"]), "order_id", "left")
        .groupBy(CUSTOMER)
        .agg(
            count("*").alias("orders_n"),
            avg("order_value").alias("avg_order_value"),
            avg("avg_review_score").alias("avg_review_score"),
            whole_days_between(F.min(PURCHASED_AT), F.max(PURCHASED_AT)).alias(
                "lifetime_days"
            ),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
        .drop(CUSTOMER)
    )
    recency_days = whole_days_between("last_purchase", analysis_end(tables))
    means = customers.withColumn("churned", recency_days >= INACTIVITY_DAYS).agg(
        count("*").alias("customers_n"),
        avg("orders_n").alias("orders_mean"),
        avg("avg_order_value").alias("avg_order_value_mean"),
        avg("avg_review_score").alias("avg_review_score_mean"),
        count_if("churned").alias("churned_customers_n"),
    )
    medians = percentile_columns(
        customers,
        [],
        {
            "orders_median": ("orders_n", 50),
            "lifetime_days_median": ("lifetime_days", 50),
        },
    )
    return merge_single_rows(means, medians).select(
        "customers_n",
        "orders_mean",
        "orders_median",
        "avg_order_value_mean",
        "avg_review_score_mean",
        "lifetime_days_median",
        analysis_end(tables).alias("analysis_end"),
        "churned_customers_n",
        try_divide("churned_customers_n", "customers_n").alias("churned_share"),
    )


def customer_histograms(
    spark: SparkSession, input_dir: str, bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms of per-customer order count, average order value and recency."""
    customers = materialize(purchase_totals(Tables(spark, input_dir)).drop(CUSTOMER))
    recency_days = whole_days_between(
        "last_purchase", scalar_aggregate(customers, F.max("last_purchase"))
    )
    metrics = customers.select(
        "orders_n",
        (col("total_value") / col("orders_n")).alias("avg_order_value"),
        recency_days.alias("recency_days"),
    )
    return histograms(metrics, metrics.columns, bins).withColumnRenamed(
        "rows_n", "customers_n"
    )
