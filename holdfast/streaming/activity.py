"""Trailing order counts and revenue per customer, updated incrementally as orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    lead,
    sequence,
    unix_date,
)

from holdfast.columns import CUSTOMER, PURCHASED_AT
from holdfast.functions.time import ceil_to_day
from holdfast.operators.frames import explode_records, repartition_by_row_count
from holdfast.operators.joins import broadcast_if_small
from holdfast.orders.layer import with_buyer, with_order_value
from holdfast.session import materialize
from holdfast.sources.store import Store, month_range_filter
from holdfast.sources.tables import Tables
from holdfast.streaming.runner import TriggerConfig, UpsertTable, run_stream

WINDOW_DAYS = 30

_SCHEMA = (
    "customer_unique_id string, as_of_date date, orders_30d bigint, revenue_30d double"
)
_KEY = [CUSTOMER, "as_of_date"]
_TOTALS = ("orders_30d", "revenue_30d")

# Each daily total explodes into up to 30 rows, which the task sorts by month for the partitioned write.
_DAYS_PER_TASK = range(10_000, 100_000)


def _sum_by_key(df: DataFrame) -> DataFrame:
    return df.groupBy(_KEY).agg(*[F.sum(name).alias(name) for name in _TOTALS])


def trailing_windows(orders: DataFrame) -> DataFrame:
    """Aggregate `orders` into trailing totals per customer and date. Each window ends at 00:00 on its date.

    Orders are pre-aggregated by day to reduce the shuffle. A window changes only when a daily total
    enters or exits it, so sums are computed on those dates and then forward-filled.
    """
    daily_totals = materialize(
        orders.groupBy(CUSTOMER, unix_date(ceil_to_day(PURCHASED_AT)).alias("day")).agg(
            count("*").alias("orders_30d"), F.sum("order_value").alias("revenue_30d")
        )
    )
    entry_record = {name: col(name) for name in ("day", *_TOTALS)}
    exit_record = {"day": col("day") + WINDOW_DAYS, **dict.fromkeys(_TOTALS)}
    changes = repartition_by_row_count(
        daily_totals, [CUSTOMER], daily_totals.count(), _DAYS_PER_TASK
    ).select(CUSTOMER, explode_records([entry_record, exit_record]))

    customer_window = Window.partitionBy(CUSTOMER).orderBy("day")
    intervals = changes.select(
        CUSTOMER,
        "day",
        (lead("day").over(customer_window) - 1).alias("unchanged_until"),
        *[
            F.sum(name)
            .over(customer_window.rangeBetween(1 - WINDOW_DAYS, 0))
            .alias(name)
            for name in _TOTALS
        ],
    )
    return (
        intervals.filter("orders_30d > 0 AND unchanged_until >= day")
        .withColumn("day", explode(sequence("day", "unchanged_until")))
        .select(CUSTOMER, date_from_unix_date("day").alias("as_of_date"), *_TOTALS)
    )


def stream_trailing_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return 30-day order counts and revenue per customer and date, for daily scoring."""
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    table = UpsertTable(
        store, "trailing_activity", _SCHEMA, _KEY, dated_by="as_of_date"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Broadcast small batches to avoid shuffling the static tables.
        orders = broadcast_if_small(batch_df)
        payments = tables["order_payments"].join(orders, "order_id", "left_semi")
        totals = trailing_windows(
            with_order_value(with_buyer(orders, tables["shop_customers"]), payments)
        )
        if table.exists():
            batch_totals = materialize(totals)
            existing_totals = table.read(month_range_filter(batch_totals, "as_of_date"))
            totals = _sum_by_key(
                batch_totals.unionByName(
                    existing_totals.join(batch_totals, _KEY, "left_semi")
                )
            )
        table.apply(totals, batch_id)

    order_stream = tables.stream("shop_orders", pace.files_per_batch).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    run_stream(order_stream, store, "trailing_activity", upsert_batch, pace)
    return table.read()
