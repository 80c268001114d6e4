"""Detect conversions: orders placed within the attribution window of a retention action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from holdfast.campaign.actions import (
    AttributionWindows,
    full_action_log,
    quarantine_invalid_actions,
    get_valid_actions,
    with_attribution_window,
)
from holdfast.campaign.events import EventLog
from holdfast.columns import CUSTOMER, PURCHASED_AT, RUN_TAG, TIER
from holdfast.functions.time import plus_days
from holdfast.operators.frames import time_range
from holdfast.operators.joins import as_of_join, broadcast_if_small, interval_join
from holdfast.operators.keys import keep_first
from holdfast.orders.layer import order_values, purchases
from holdfast.session import run_concurrently, materialize, meanwhile
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

_CONVERSION_KEY = [CUSTOMER, RUN_TAG, "order_id"]
_METADATA = [TIER, "holdout", "coupon_code", "conversion_window_days"]


def attribute_orders(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """For each customer, run and order, return the run's earliest action whose window contains the order.

    Joining orders directly to actions would be quadratic for high-volume customers. Orders are instead
    joined to the overall time span of each run and tier, giving about one match per output row. Usually
    the window of the span's first action contains the order. Otherwise, since all windows in a tier have
    the same length, the only candidate is the first action executed at most one window before the order.
    """
    group_keys = [CUSTOMER, RUN_TAG, TIER]
    action = struct("executed_at", "action_id", "channel", "holdout", "coupon_code")
    spans = actions.groupBy(*group_keys, "window_days").agg(
        F.min("executed_at").alias("span_start"),
        F.max("window_end").alias("span_end"),
        F.min(action).alias("action"),
    )
    candidates = materialize(
        interval_join(
            spans, orders, CUSTOMER, start="span_start", end="span_end", at=PURCHASED_AT
        )
    )
    lookback_start = plus_days(PURCHASED_AT, -col("window_days"))
    in_first_window = col("span_start") >= lookback_start
    later_action_matches = as_of_join(
        candidates.filter(~in_first_window).drop("action"),
        actions,
        group_keys,
        at=lookback_start,
        fact_time="executed_at",
        value=action,
        name="action",
        forward=True,
    ).filter(col("action.executed_at") <= col(PURCHASED_AT))
    matched = (
        candidates.filter(in_first_window)
        .unionByName(later_action_matches)
        .drop("span_start", "span_end")
    )
    return keep_first(matched, _CONVERSION_KEY, ["action"]).select(
        *_CONVERSION_KEY,
        "action.channel",
        TIER,
        "action.holdout",
        coalesce("action.coupon_code", lit("")).alias("coupon_code"),
        col("window_days").alias("conversion_window_days"),
        col(PURCHASED_AT).alias("event_ts"),
    )


def _filter_orders_to_window_range(orders: DataFrame, actions: DataFrame) -> DataFrame:
    return orders.filter(
        col(PURCHASED_AT).between(*time_range(actions, "executed_at", "window_end"))
    )


class _ConversionCheckpoint:
    """Tracks the action and order ids processed by earlier runs with the same attribution windows.

    Progress is tracked by id rather than timestamp, so late-arriving rows are always matched.
    """

    def __init__(self, store: Store, windows: AttributionWindows):
        checkpoint_dir = f"conversion_inputs/{windows.high_days}-{windows.medium_days}-{windows.low_days}"
        self._actions = store.log(f"{checkpoint_dir}/actions")
        self._orders = store.log(f"{checkpoint_dir}/orders")

    def unsettled(
        self, actions: DataFrame, orders: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate actions and pending orders (new, or potentially matching a new action)."""
        if not (self._actions.exists() and self._orders.exists()):
            return actions, orders
        new_actions = materialize(
            actions.join(
                self._actions.read("action_id bigint"), "action_id", "left_anti"
            )
        )
        affected_orders = _filter_orders_to_window_range(orders, new_actions).join(
            new_actions.select(CUSTOMER).distinct(), CUSTOMER, "left_semi"
        )
        new_orders = orders.join(
            self._orders.read("order_id string"), "order_id", "left_anti"
        )
        orders = materialize(new_orders.unionByName(affected_orders).distinct())
        min_ts, max_ts = time_range(orders, PURCHASED_AT, PURCHASED_AT)
        overlapping_actions = actions.filter(
            (col("window_end") >= min_ts) & (col("executed_at") <= max_ts)
        )
        return (
            overlapping_actions.join(
                broadcast_if_small(orders.select(CUSTOMER).distinct()),
                CUSTOMER,
                "left_semi",
            ),
            orders,
        )

    def record(self, actions: DataFrame, orders: DataFrame) -> None:
        run_concurrently(
            actions.sparkSession,
            lambda: self._actions.append_new(
                actions.select("action_id"), ["action_id"]
            ),
            lambda: self._orders.append_new(orders.select("order_id"), ["order_id"]),
        )


def detect_conversions(
    tables: Tables, event_log: EventLog, store: Store, windows: AttributionWindows
) -> DataFrame:
    """Append new conversions to the event log as `converted` events, and return them.

    An order value that overflows the log's decimal type is stored in the event's metadata.
    """
    all_actions = with_attribution_window(
        get_valid_actions(full_action_log(tables, store)), windows.days()
    )
    all_orders = materialize(
        _filter_orders_to_window_range(purchases(tables), all_actions).select(
            CUSTOMER, "order_id", PURCHASED_AT
        )
    )
    checkpoint = _ConversionCheckpoint(store, windows)
    actions, orders = checkpoint.unsettled(all_actions, all_orders)

    event_key = [*_CONVERSION_KEY, "channel"]
    logged_keys = (
        event_log.around(orders, PURCHASED_AT)
        .filter(col("event_type") == "converted")
        .select(event_key)
        .distinct()
    )
    order_totals = order_values(
        tables["order_payments"].join(orders, "order_id", "left_semi")
    )
    attributed = (
        attribute_orders(actions, orders)
        .join(logged_keys, event_key, "left_anti")
        .join(order_totals, "order_id", "left")
    )
    conversions = materialize(
        attributed.select(*event_key, *_METADATA, "event_ts", "order_value")
    )
    decimal_value = col("order_value").try_cast("decimal(10,2)")
    overflow_value = when(decimal_value.isNull(), col("order_value")).alias(
        "order_value"
    )
    inserted = event_log.append(
        conversions.withColumns(
            {
                "event_type": lit("converted"),
                "order_value": decimal_value,
                "metadata": to_json(
                    struct(*_METADATA, overflow_value), {"ignoreNullFields": "true"}
                ),
            }
        )
    )
    with meanwhile(store.spark, lambda: checkpoint.record(all_actions, orders)):
        store.report_counts("conversion_detection", inserted=inserted.count())
    return conversions


def conversion_detection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    windows: AttributionWindows = AttributionWindows(),
) -> DataFrame:
    """Log each order within an action's attribution window as a conversion, once per campaign run.

    Holdout conversions are included because lift compares treated and holdout groups. Later runs are
    incremental and only look for matches involving new actions or orders. Returns the newly logged conversions.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    event_log = EventLog(store, tables["retention_events"])
    with meanwhile(
        spark, lambda: quarantine_invalid_actions(tables["retention_actions"], store)
    ):
        return detect_conversions(tables, event_log, store, windows)
