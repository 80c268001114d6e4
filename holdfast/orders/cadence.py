"""Purchase cadence per order: time between a customer's orders and trailing-window metrics.

A trailing sum is the current running sum minus the running sum at the window start, which takes
linear time. Most customers need only one shuffle and standard window functions. Hot keys, such as
shared accounts, can have too many orders for one task, so their running sums use range partitioning.
Both paths use the same arithmetic and are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lead, lit, row_number, when

from holdfast.columns import CUSTOMER, PURCHASED_AT
from holdfast.functions.time import (
    MICROS_PER_DAY,
    days_between,
    epoch_micros,
    plus_days,
)
from holdfast.functions.values import to_indicator, is_finite
from holdfast.operators.frames import union_all
from holdfast.operators.joins import broadcast_if_small, split_hot_keys
from holdfast.operators.ordered import with_running_aggregates
from holdfast.orders.layer import purchases_with_value
from holdfast.session import materialize
from holdfast.sources.tables import Tables

TRAILING_WINDOWS = (30, 60, 90, 180)

# Accounts with more orders than this are treated as hot keys and split across tasks.
HOT_ACCOUNT_ORDERS = 5_000

# Amounts are summed as fixed-point integer digits of this bit width, scaled by these powers of two.
_DIGIT_BITS = 26
_DIGIT_POWERS = range(-3 * _DIGIT_BITS, 2 * _DIGIT_BITS, _DIGIT_BITS)


def _summands() -> dict[str, Column]:
    """Split an order into components whose running sums can be subtracted without precision loss.

    Non-finite amounts are counted by sign (NaN as both), so they only affect the windows that contain them.
    """
    value = col("order_value")
    overflow_unit = 2.0**_DIGIT_POWERS.stop
    amount = when(is_finite(value), value).otherwise(0.0)
    return {
        "orders": lit(1),
        **{
            f"digit_{i}": (amount % 2.0 ** (power + _DIGIT_BITS) / 2.0**power).cast(
                "long"
            )
            for i, power in enumerate(_DIGIT_POWERS)
        },
        "rest": amount - amount % overflow_unit,
        "above": to_indicator(~is_finite(value) & (value > 0)),
        "below": to_indicator(~is_finite(value) & (-value > 0)),
    }


def _trailing_metrics(
    sum_over_window: Callable[[int, str], Column], windows: Sequence[int]
) -> list[Column]:
    """Build order count and revenue columns per window from the trailing sum of each `_summands` component."""

    def compute_revenue(days: int) -> Column:
        digit_total = sum(
            sum_over_window(days, f"digit_{i}") * 2.0**power
            for i, power in enumerate(_DIGIT_POWERS)
        )
        pos_inf_term, neg_inf_term = (
            when(sum_over_window(days, sign) > 0, float("inf")).otherwise(0.0)
            for sign in ("above", "below")
        )
        return digit_total + sum_over_window(days, "rest") + pos_inf_term - neg_inf_term

    return [
        *[sum_over_window(days, "orders").alias(f"orders_{days}d") for days in windows],
        *[compute_revenue(days).alias(f"revenue_{days}d") for days in windows],
    ]


def _cadence_by_window(orders: DataFrame, windows: Sequence[int]) -> DataFrame:
    time_window = Window.partitionBy(CUSTOMER).orderBy("micros")
    sequence_window = Window.partitionBy(CUSTOMER).orderBy("micros", "order_id")
    summands = _summands()
    measures = {
        "order_seq": row_number().over(sequence_window).cast("long"),
        "previous_purchase": lag(PURCHASED_AT).over(sequence_window),
        "next_purchase": lead(PURCHASED_AT).over(sequence_window),
    }
    for days in (0, *windows):
        cumulative_window = time_window.rangeBetween(
            Window.unboundedPreceding, -days * MICROS_PER_DAY
        )
        measures |= {
            f"{name}_{days}d_back": F.sum(name).over(cumulative_window)
            for name in summands
        }

    def sum_over_window(days: int, name: str) -> Column:
        return F.expr(f"{name}_0d_back - coalesce({name}_{days}d_back, 0)")

    running_sums = orders.withColumns(
        {"micros": epoch_micros(PURCHASED_AT), **summands}
    ).withColumns(measures)
    return running_sums.select("*", *_trailing_metrics(sum_over_window, windows))


def _cadence_by_range_partition(orders: DataFrame, windows: Sequence[int]) -> DataFrame:
    summands = _summands()
    days_back = col("days_back")
    timestamp_totals = orders.groupBy(CUSTOMER, PURCHASED_AT).agg(
        *[F.sum(expr).alias(name) for name, expr in summands.items()]
    )
    window_boundaries = timestamp_totals.withColumn(
        "days_back", explode(lit([0, *windows]))
    )
    running_sums = with_running_aggregates(
        window_boundaries.withColumn("at", plus_days(PURCHASED_AT, -days_back)),
        [CUSTOMER],
        ["at", "days_back"],
        sums={
            f"{name}_so_far": when(days_back == 0, col(name)).otherwise(0)
            for name in summands
        },
    )

    def sum_over_window(days: int, name: str) -> Column:
        running_sum = col(f"{name}_so_far")
        return F.sum(
            when(days_back == 0, running_sum).when(days_back == days, -running_sum)
        )

    trailing_metrics = running_sums.groupBy(CUSTOMER, PURCHASED_AT).agg(
        *_trailing_metrics(sum_over_window, windows)
    )
    sequenced_orders = with_running_aggregates(
        orders,
        [CUSTOMER],
        [PURCHASED_AT, "order_id"],
        sums={"order_seq": lit(1)},
        previous={"previous_purchase": PURCHASED_AT},
        following={"next_purchase": PURCHASED_AT},
    )
    return sequenced_orders.join(
        broadcast_if_small(trailing_metrics), [CUSTOMER, PURCHASED_AT]
    )


def purchase_cadence(
    orders: DataFrame,
    windows: Sequence[int] = TRAILING_WINDOWS,
    hot_account_orders: int = HOT_ACCOUNT_ORDERS,
) -> DataFrame:
    """Compute sequence number, gaps, and trailing orders and revenue for each `purchases_with_value` row.

    Each window excludes its start and includes its end, the order's timestamp, so it covers
    all of the customer's orders with that timestamp.
    """
    regular_orders, hot_orders = split_hot_keys(
        materialize(orders), CUSTOMER, hot_account_orders
    )
    cadence_dfs = [_cadence_by_window(regular_orders, windows)]
    if hot_orders is not None:
        cadence_dfs.append(_cadence_by_range_partition(hot_orders, windows))
    return union_all(cadence_dfs).select(
        "order_id",
        CUSTOMER,
        "order_seq",
        days_between("previous_purchase", PURCHASED_AT).alias("gap_days"),
        days_between(PURCHASED_AT, "next_purchase").alias("days_to_next_order"),
        *[
            f"{measure}_{days}d"
            for days in windows
            for measure in ("orders", "revenue")
        ],
    )


def order_cadence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each order's trailing metrics and gaps to the customer's previous and next orders."""
    return purchase_cadence(purchases_with_value(Tables(spark, input_dir)))
