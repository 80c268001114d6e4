"""Data quality checks on the raw tables, to be reviewed before downstream modelling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from holdfast.columns import CUSTOMER, PURCHASED_AT, RUN_TAG, SNAPSHOT
from holdfast.functions.values import or_zero
from holdfast.operators.frames import (
    explode_records,
    insert_after,
    scalar_aggregate,
    merge_single_rows,
    union_all,
)
from holdfast.orders.layer import item_totals, order_values, review_totals
from holdfast.session import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

_ROW_COUNT_COLUMNS = {
    "shop_orders": "order_rows",
    "shop_customers": "customer_rows",
    "order_items": "item_rows",
    "order_payments": "payment_rows",
    "order_reviews": "review_rows",
    "products": "product_rows",
}

_OPERATIONAL_DATES = {
    "purchase_nulls": PURCHASED_AT,
    "approved_nulls": "order_approved_at",
    "carrier_nulls": "order_delivered_carrier_date",
    "delivered_nulls": "order_delivered_customer_date",
    "estimated_nulls": "order_estimated_delivery_date",
}


@dataclass(frozen=True)
class KeyRule:
    """A table's expected primary key and its foreign key (`link`) to a parent table."""

    table: str
    key: tuple[str, ...]
    link: str
    parent: str


KEY_RULES = (
    KeyRule("shop_orders", ("order_id",), "customer_id", "shop_customers"),
    KeyRule("order_items", ("order_id", "order_item_id"), "order_id", "shop_orders"),
    KeyRule(
        "order_payments", ("order_id", "payment_sequential"), "order_id", "shop_orders"
    ),
    KeyRule("order_reviews", ("review_id",), "order_id", "shop_orders"),
    KeyRule("score_feed", (CUSTOMER, SNAPSHOT), CUSTOMER, "shop_customers"),
    KeyRule(
        "retention_actions",
        (CUSTOMER, RUN_TAG, "action_type", "channel", "holdout"),
        CUSTOMER,
        "shop_customers",
    ),
)


def source_profile(tables: Tables) -> DataFrame:
    """Profile the order tables in one row: row counts, date range, distinct customers and per-order means."""
    orders = tables["shop_orders"]
    customers = tables["shop_customers"]
    reviews = tables["order_reviews"]

    def average_per_order(totals: DataFrame, column: str, alias: str) -> DataFrame:
        return totals.join(orders, "order_id", "left_semi").agg(
            avg(column).alias(alias)
        )

    customers_with_orders = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return merge_single_rows(
        *[
            tables[name].agg(count("*").alias(count_col))
            for name, count_col in _ROW_COUNT_COLUMNS.items()
        ],
        orders.agg(
            F.min(PURCHASED_AT).alias("first_purchase"),
            F.max(PURCHASED_AT).alias("last_purchase"),
            count_distinct("customer_id").alias("order_customer_ids"),
        ),
        customers.agg(count_distinct(CUSTOMER).alias("persons")),
        customers_with_orders.agg(count_distinct(CUSTOMER).alias("ordering_persons")),
        reviews.agg(
            F.min("review_score").alias("min_review_score"),
            F.max("review_score").alias("max_review_score"),
            avg("review_score").alias("avg_review_score"),
        ),
        average_per_order(
            item_totals(tables["order_items"]), "items_n", "avg_items_per_order"
        ),
        average_per_order(
            order_values(tables["order_payments"]),
            "order_value",
            "avg_payment_per_order",
        ),
        average_per_order(
            review_totals(reviews), "avg_review_score", "avg_order_review"
        ),
    )


def source_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the six order tables, and publish their inventory with row and column counts."""
    tables = Tables(spark, input_dir)
    profile = materialize(source_profile(tables))
    inventory = explode_records(
        {
            "table_name": name,
            "rows_n": col(count_col),
            "columns_n": len(tables[name].columns),
        }
        for name, count_col in _ROW_COUNT_COLUMNS.items()
    )
    Store(spark, output_dir).table("table_inventory", format="csv").publish(
        profile.select(inventory).sortWithinPartitions(desc("rows_n"))
    )
    return profile


def order_status_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders and null operational dates for each raw status value."""
    orders = Tables(spark, input_dir)["shop_orders"]
    status_counts = orders.groupBy("order_status").agg(
        count("*").alias("orders_n"),
        *[
            count_if(isnull(column)).alias(name)
            for name, column in _OPERATIONAL_DATES.items()
        ],
    )
    share = col("orders_n") / scalar_aggregate(orders, count("*"))
    return insert_after(status_counts, "orders_n", share.alias("order_share"))


def payment_type_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the payment count, distinct order count and average value for each payment type."""
    payments = Tables(spark, input_dir)["order_payments"]
    return payments.groupBy("payment_type").agg(
        count("*").alias("payments_n"),
        count_distinct("order_id").alias("orders_n"),
        avg("payment_value").alias("avg_payment_value"),
    )


def key_integrity(df: DataFrame, parent_df: DataFrame, rule: KeyRule) -> DataFrame:
    """Return a single row with a table's duplicate key and orphan row counts."""
    rows_per_key = col("count")
    duplicate_stats = (
        df.groupBy(*rule.key)
        .count()
        .agg(
            or_zero(F.sum(rows_per_key)).alias("rows_n"),
            or_zero(F.sum(rows_per_key - 1)).alias("duplicate_rows"),
            count_if(rows_per_key > 1).alias("duplicated_keys"),
        )
    )
    # Pre-aggregate both sides to one row per join key, so a hot key cannot skew the join.
    orphan_stats = (
        df.groupBy(rule.link)
        .count()
        .join(
            parent_df.groupBy(rule.link).agg(lit(True).alias("exists")),
            rule.link,
            "left",
        )
        .agg(or_zero(F.sum(when(isnull("exists"), rows_per_key))).alias("orphan_rows"))
    )
    return merge_single_rows(duplicate_stats, orphan_stats).select(
        lit(rule.table).alias("table_name"),
        "*",
        (col("duplicate_rows") == 0).alias("key_is_unique"),
    )


def key_integrity_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check for duplicate keys and orphan rows that would break one-to-one joins."""
    tables = Tables(spark, input_dir)
    return union_all(
        key_integrity(tables[rule.table], tables[rule.parent], rule)
        for rule in KEY_RULES
    )
