"""The order layer: orders enriched with their customer and item, payment and review aggregates.

Child tables are aggregated to one row per order before joining, so multiple payments or
reviews never cause join fan-out. Child rows are not deduplicated; every occurrence is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    size,
    when,
)

from holdfast.columns import CUSTOMER, PURCHASED_AT
from holdfast.functions.time import days_between
from holdfast.functions.values import ColumnOrName, to_indicator, or_zero
from holdfast.operators.frames import repartition_by_row_count, union_all
from holdfast.session import materialize
from holdfast.sources.tables import Tables

PAYMENT_METHODS = ("credit_card", "boleto", "voucher", "debit_card")

_LAYER_MEASURES = (
    "items_n",
    "distinct_products_n",
    "distinct_sellers_n",
    "total_item_price",
    "total_freight_value",
    "distinct_categories_n",
    "total_payment_value",
    "max_installments",
    "payment_types_n",
    *(f"{method}_value" for method in PAYMENT_METHODS),
    "avg_review_score",
)

# Covers both orders and their child rows, since a task aggregates and sorts them all (about 100 bytes per row).
_ROWS_PER_TASK = range(20_000, 400_000)


def is_delivered() -> Column:
    return col("order_status") == "delivered"


def with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer and their state, dropping orders with no purchase timestamp or matching customer."""
    return orders.filter(col(PURCHASED_AT).isNotNull()).join(customers, "customer_id")


def purchases(tables: Tables) -> DataFrame:
    """Apply `with_buyer` to the input tables."""
    return with_buyer(tables["shop_orders"], tables["shop_customers"])


def materialize_purchases(tables: Tables) -> DataFrame:
    """Materialize the `purchases` columns the order layer needs, for jobs that also read them directly.

    Partitions are sized by row count, so downstream tasks stay bounded and do not share memory with the join.
    """
    delivery_cols = (
        "order_status",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
    )
    projected = purchases(tables).select(
        "order_id", CUSTOMER, "customer_state", PURCHASED_AT, *delivery_cols
    )
    return materialize(
        repartition_by_row_count(
            projected, ["order_id"], tables["shop_orders"].count(), _ROWS_PER_TASK
        )
    )


def _distinct_count(column: ColumnOrName) -> Column:
    """Count distinct values per order. Multiple `count_distinct` calls would each shuffle a copy of the rows."""
    return size(collect_set(column)).cast("bigint")


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's `category`, using the English name when available."""
    category = coalesce(
        "product_category_name_english", "product_category_name", lit("unknown")
    )
    return items.join(products, "product_id", "left").select(
        *items.columns, category.alias("category")
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item counts, amounts and distinct counts per order, including `category` if present."""
    measures = [
        count("*").alias("items_n"),
        _distinct_count("product_id").alias("distinct_products_n"),
        _distinct_count("seller_id").alias("distinct_sellers_n"),
        F.sum("price").alias("total_item_price"),
        F.sum("freight_value").alias("total_freight_value"),
    ]
    if "category" in items.columns:
        measures.append(_distinct_count("category").alias("distinct_categories_n"))
    return items.groupBy("order_id").agg(*measures)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order, in total and by payment method."""
    method_totals = [
        F.sum(when(col("payment_type") == method, col("payment_value"))).alias(
            f"{method}_value"
        )
        for method in PAYMENT_METHODS
    ]
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        count_distinct("payment_type").alias("payment_types_n"),
        *method_totals,
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        avg("review_score").alias("avg_review_score")
    )


def order_values(payments: DataFrame) -> DataFrame:
    """Sum payments into `order_value` for each order that has a payment row."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("order_value"))


def with_order_value(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `order_value`, which is 0 for an order without payments."""
    joined = orders.join(order_values(payments), "order_id", "left")
    return joined.withColumn("order_value", or_zero("order_value"))


def purchases_with_value(tables: Tables) -> DataFrame:
    """Return one row per order with its customer, purchase timestamp and value."""
    orders = with_order_value(purchases(tables), tables["order_payments"])
    return orders.select("order_id", CUSTOMER, PURCHASED_AT, "order_value")


def order_layer(tables: Tables, bought: DataFrame | None = None) -> DataFrame:
    """Build the order fact table, one row per purchase. Missing measures default to 0.

    Inputs are repartitioned by `order_id` based on their total row count, so task size stays
    bounded regardless of the session's shuffle partition setting. To reuse the result of
    `materialize_purchases`, pass it as `bought`.
    """
    table_names = ("shop_orders", "order_items", "order_payments", "order_reviews")
    total_rows = union_all(
        tables[name].select("order_id") for name in table_names
    ).count()

    def repartition_by_order(df: DataFrame) -> DataFrame:
        return repartition_by_row_count(df, ["order_id"], total_rows, _ROWS_PER_TASK)

    items = with_category(tables["order_items"], tables["products"])
    delay_days = days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"
    )
    return (
        repartition_by_order(purchases(tables) if bought is None else bought)
        .join(item_totals(repartition_by_order(items)), "order_id", "left")
        .join(
            payment_totals(repartition_by_order(tables["order_payments"])),
            "order_id",
            "left",
        )
        .join(
            review_totals(repartition_by_order(tables["order_reviews"])),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            CUSTOMER,
            "customer_state",
            PURCHASED_AT,
            *[or_zero(name).alias(name) for name in _LAYER_MEASURES],
            or_zero(delay_days).alias("delivery_delay_days"),
            to_indicator(is_delivered()).alias("delivered_flag"),
        )
    )


def order_layer_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each order with its customer, item, category, payment, review and delivery facts."""
    return order_layer(Tables(spark, input_dir))
