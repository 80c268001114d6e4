"""Point-in-time customer snapshots as of the start of each month.

To avoid joining orders to all later snapshots, each order is assigned to the first snapshot
that includes it and the few whose trailing windows still cover it. Lifetime measures are then
accumulated over at most one row per month, and the last state is forward-filled. Except for hot
accounts, all steps share a single shuffle of narrow order rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    percentile,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from holdfast.columns import CUSTOMER, PURCHASED_AT, SNAPSHOT
from holdfast.functions.time import (
    ceil_to_day,
    micros_between,
    month_from_number,
    month_number,
)
from holdfast.functions.values import ColumnOrName, as_column, or_false
from holdfast.operators.frames import repartition_by_row_count, union_all
from holdfast.operators.joins import broadcast_if_small, split_by_keys
from holdfast.operators.ordered import with_running_aggregates
from holdfast.operators.percentiles import percentiles_from_counts
from holdfast.orders.cadence import HOT_ACCOUNT_ORDERS
from holdfast.session import materialize

# Days of order history that must precede the first snapshot.
WARM_UP_DAYS = 180

# Each order explodes into several wide monthly rows, using a few kB in a task's aggregations and sorts.
_ORDERS_PER_TASK = range(8_000, 100_000)

# A function that can re-aggregate its own partial results (sum, min or max), and its input column.
CumulativeAggregate = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


@dataclass(frozen=True)
class Measures:
    """Measures to compute per snapshot in addition to the purchase gap statistics.

    `trailing` holds SQL aggregates over orders; each produces a `<name>_<days>d` column per window.
    `latest` lists the columns for which to return the last non-null value.
    """

    lifetime: Mapping[str, CumulativeAggregate] = field(default_factory=dict)
    trailing: Mapping[str, str] = field(default_factory=dict)
    windows: Sequence[int] = ()
    latest: Sequence[str] = ()


def _month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


class OrderHistory:
    """Purchase history (one row per order) prepared for building monthly snapshots.

    Pass `purchases` (customer and purchase timestamp) if it is cheaper to compute than `orders`.
    The wide order rows are then materialized only if there is a hot account. `only_month`
    restricts the snapshots to that date's month.
    """

    def __init__(
        self,
        orders: DataFrame,
        hot_account_orders: int = HOT_ACCOUNT_ORDERS,
        purchases: DataFrame | None = None,
        only_month: date | None = None,
    ):
        if purchases is None:
            orders = purchases = materialize(orders)
        # A single pass produces one row per hot account and one row for all other accounts combined.
        summary_aggs = [
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("orders").alias("orders"),
        ]
        purchase_dates = purchases.selectExpr(
            CUSTOMER, f"date({PURCHASED_AT}) AS first", "first AS last", "1 AS orders"
        )
        hot_account = when(col("orders") > hot_account_orders, col(CUSTOMER)).alias(
            CUSTOMER
        )
        account_stats = materialize(
            purchase_dates.groupBy(CUSTOMER)
            .agg(*summary_aggs)
            .groupBy(hot_account)
            .agg(*summary_aggs)
        )
        self.first_day, self.last_day, order_count, hot_account_count = (
            account_stats.agg(*summary_aggs, count(CUSTOMER)).first()
        )
        if hot_account_count and orders is not purchases:
            # Materialize so the hot and regular branches don't each recompute the upstream joins.
            orders = materialize(orders)
        self._ordinary, self._hot = split_by_keys(
            orders, account_stats.select(CUSTOMER).dropna(), hot_account_count
        )
        self._orders_n = order_count or 0
        self._only_month = only_month

    def months(self, horizon_days: int) -> range:
        """Return the month numbers of snapshots with a full warm-up period and follow-up horizon."""
        if self._only_month is not None:
            return range(
                _month_number(self._only_month), _month_number(self._only_month) + 1
            )
        if self.first_day is None:
            return range(0)
        first_month = _month_number(self.first_day + timedelta(WARM_UP_DAYS - 1)) + 1
        return range(
            first_month, _month_number(self.last_day - timedelta(horizon_days)) + 1
        )

    def snapshots(
        self, months: range, min_orders: int, measures: Measures = Measures()
    ) -> DataFrame:
        """Return one row per customer and snapshot once the customer has at least `min_orders` orders.

        Includes `measures`, `total_orders`, `first_purchase`, `last_purchase`, `median_gap_micros`
        and `std_gap_micros`, all as of midnight on the snapshot date, plus `next_purchase`, the
        only look-ahead column.
        """
        regular_orders = _with_first_snapshot(
            repartition_by_row_count(
                self._ordinary, [CUSTOMER], self._orders_n, _ORDERS_PER_TASK
            ),
            months,
        )
        branches = [
            (regular_orders, _with_gap_stats_by_window(regular_orders, min_orders))
        ]
        if self._hot is not None:
            hot_orders = _with_first_snapshot(self._hot, months)
            branches.append(
                (hot_orders, _with_gap_stats_by_histogram(hot_orders, months))
            )

        branch_snapshots = []
        for orders, orders_with_gap_stats in branches:
            states = _compute_cumulative_measures(
                orders_with_gap_stats, months, measures
            ).filter(col("total_orders") >= min_orders)
            for column in measures.latest:
                states = _with_latest(states, orders, column)
            branch_snapshots.append(_forward_fill_states(states))
        return union_all(branch_snapshots)


def _first_snapshot_on_or_after(day: ColumnOrName, months: range) -> Column:
    """Return the first snapshot month on or after `day`, or `months.stop` if there is none."""
    snapshot_month = month_number(date_sub(day, 1)) + 1
    return least(greatest(snapshot_month, lit(months.start)), lit(months.stop))


def _with_first_snapshot(orders: DataFrame, months: range) -> DataFrame:
    """Add `seen_on` (purchase time rounded up to midnight) and `first_seen` (the order's first snapshot)."""
    dated_orders = orders.withColumn("seen_on", ceil_to_day(PURCHASED_AT))
    return dated_orders.withColumn(
        "first_seen", _first_snapshot_on_or_after("seen_on", months)
    )


def _with_gap_stats_by_window(orders: DataFrame, min_orders: int) -> DataFrame:
    """Add the customer's purchase gap median and standard deviation as of the order's first snapshot.

    Most customers buy only once, so those who never reach `min_orders` are filtered out before
    the wide rows are built.
    """
    purchase_window = Window.partitionBy(CUSTOMER).orderBy("first_seen", PURCHASED_AT)
    as_of_window = Window.partitionBy(CUSTOMER).orderBy("first_seen")
    account_window = purchase_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        orders.withColumns(
            {
                "previous_purchase": lag(PURCHASED_AT).over(purchase_window),
                "account_orders": count("*").over(account_window),
            }
        )
        .filter(col("account_orders") >= min_orders)
        .withColumn("gap", micros_between("previous_purchase", PURCHASED_AT))
        .withColumns(
            {
                "median_gap_micros": percentile("gap", 0.5).over(as_of_window),
                "std_gap_micros": stddev_samp("gap").over(as_of_window),
            }
        )
    )


def _with_gap_stats_by_histogram(orders: DataFrame, months: range) -> DataFrame:
    """Like `_with_gap_stats_by_window`, but use a gap histogram for accounts too large for one task."""
    narrow_orders = orders.select(CUSTOMER, "order_id", PURCHASED_AT, "first_seen")
    lagged_orders = with_running_aggregates(
        narrow_orders,
        [CUSTOMER],
        [PURCHASED_AT, "order_id"],
        previous={"previous_purchase": PURCHASED_AT},
    )
    gap = micros_between("previous_purchase", PURCHASED_AT).cast("double")
    keys = [CUSTOMER, "first_seen"]
    histogram = materialize(
        lagged_orders.filter(gap.isNotNull() & (col("first_seen") < months.stop))
        .groupBy(*keys, gap.alias("value"))
        .agg(count("*").alias("rows_n"))
        .withColumn("first_seen", explode(sequence("first_seen", lit(months.stop - 1))))
        .groupBy(*keys, "value")
        .agg(F.sum("rows_n").alias("rows_n"))
    )
    medians = percentiles_from_counts(histogram, keys, [50]).select(
        *keys, col("percentile").alias("median_gap_micros")
    )
    # Center on the median to avoid catastrophic cancellation when gaps are long and nearly equal.
    centered_gap = col("value") - col("median_gap_micros")
    n, total, sum_of_squares = (
        F.sum(col("rows_n") * F.pow(centered_gap, power)) for power in (0, 1, 2)
    )
    variance = try_divide(greatest(sum_of_squares - total * total / n, lit(0.0)), n - 1)
    gap_stats = (
        histogram.join(broadcast_if_small(medians), keys)
        .groupBy(*keys, "median_gap_micros")
        .agg(sqrt(variance).alias("std_gap_micros"))
    )
    return orders.join(broadcast_if_small(gap_stats), keys, "left")


def _compute_cumulative_measures(
    orders: DataFrame, months: range, measures: Measures
) -> DataFrame:
    """Aggregate orders with gap statistics into numeric measures per customer.

    Each output row is valid from `month` through `unchanged_until`.
    """
    lifetime_aggs: dict[str, CumulativeAggregate] = {
        "total_orders": (F.sum, lit(1)),
        "first_purchase": (F.min, PURCHASED_AT),
        "last_purchase": (F.max, PURCHASED_AT),
        **measures.lifetime,
    }
    gap_stat_columns = ("median_gap_micros", "std_gap_micros")
    trailing_aggs = {
        f"{name}_{days}d": f"coalesce({aggregate} FILTER (WHERE age_days < {days}), 0)"
        for days in measures.windows
        for name, aggregate in measures.trailing.items()
    }

    # Explode each order by month until it falls outside every trailing window, so the state
    # forward-filled from a customer's last exploded month has empty windows.
    expiry_month = _first_snapshot_on_or_after(
        date_add("seen_on", max(measures.windows, default=0)), months
    )
    order_months = orders.withColumn(
        "month", explode(sequence("first_seen", expiry_month))
    )
    order_months = order_months.withColumn(
        "age_days", datediff(month_from_number("month"), "seen_on")
    )

    def when_first_snapshot(value: ColumnOrName) -> Column:
        return when(col("month") == col("first_seen"), as_column(value))

    monthly = order_months.groupBy(CUSTOMER, "month").agg(
        *[
            agg_func(when_first_snapshot(value)).alias(name)
            for name, (agg_func, value) in lifetime_aggs.items()
        ],
        *[F.max(when_first_snapshot(name)).alias(name) for name in gap_stat_columns],
        *[expr(f"{aggregate} AS {name}") for name, aggregate in trailing_aggs.items()],
    )

    month_window = Window.partitionBy(CUSTOMER).orderBy("month")
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    lookahead_window = month_window.rowsBetween(1, Window.unboundedFollowing)
    states = monthly.select(
        CUSTOMER,
        "month",
        (lead("month", default=months.stop).over(month_window) - 1).alias(
            "unchanged_until"
        ),
        F.min("first_purchase").over(lookahead_window).alias("next_purchase"),
        *[
            agg_func(name).over(cumulative_window).alias(name)
            for name, (agg_func, _) in lifetime_aggs.items()
        ],
        *[
            last(name, ignorenulls=True).over(cumulative_window).alias(name)
            for name in gap_stat_columns
        ],
        *trailing_aggs,
    )
    return states.filter(col("month") < months.stop)


def _forward_fill_states(states: DataFrame) -> DataFrame:
    """Forward-fill each state to every snapshot from `month` through `unchanged_until`."""
    return (
        states.withColumn("month", explode(sequence("month", "unchanged_until")))
        .withColumn(SNAPSHOT, month_from_number("month"))
        .drop("unchanged_until")
    )


def _with_latest(states: DataFrame, orders: DataFrame, column: str) -> DataFrame:
    """Add the last non-null value of `column` as of each state's month.

    String columns are kept out of `_compute_cumulative_measures`, where they would force the
    slower sort-based aggregation on all measures. Both join sides have at most one row per month
    and are already partitioned by customer. Before the forward fill, the wide state rows are also
    sorted, so the sort-merge join streams them.
    """
    value_history = (
        orders.filter(isnotnull(column))
        .groupBy(col(CUSTOMER).alias("buyer"), col("first_seen").alias("since"))
        .agg(max_by(column, struct(PURCHASED_AT, "order_id")).alias(column))
        .withColumn(
            "replaced", lead("since").over(Window.partitionBy("buyer").orderBy("since"))
        )
    )
    is_effective = (col("month") >= col("since")) & ~or_false(
        col("month") >= col("replaced")
    )
    joined = states.join(
        value_history.hint("merge"),
        (col(CUSTOMER) == col("buyer")) & is_effective,
        "left",
    )
    return joined.drop("buyer", "since", "replaced")
