"""Join retention actions to subsequent orders and conversions, regardless of arrival order.

Both input streams are unioned into one query. Each micro-batch persists its new rows for each
side, then joins them to the other side's stored rows within the relevant time range.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from holdfast.campaign.actions import (
    AttributionWindows,
    get_valid_actions,
    with_evaluation_window,
    with_attribution_window,
)
from holdfast.campaign.events import CONVERSION_TYPES, has_type
from holdfast.campaign.kpis import WINDOWED_COLUMNS, with_first_conversion
from holdfast.columns import CUSTOMER, PURCHASED_AT
from holdfast.functions.values import or_false
from holdfast.operators.frames import conform_to_schema, time_range, union_all
from holdfast.operators.joins import broadcast_if_small, interval_join
from holdfast.orders.layer import with_buyer
from holdfast.session import run_concurrently, materialize
from holdfast.sources.store import MONTH, Store, month_key
from holdfast.sources.tables import Tables
from holdfast.streaming.runner import (
    TriggerConfig,
    UpsertTable,
    batch_label,
    run_stream,
)

_ORDER_COLUMNS = ["order_id", "customer_id", PURCHASED_AT]
_MATCH_SCHEMA = """
    action_id bigint, order_id string, customer_unique_id string, risk_tier string,
    holdout boolean, order_ts timestamp_ntz"""
_EVALUATION_SCHEMA = """
    action_id bigint, risk_tier string, holdout boolean, window_end timestamp_ntz,
    converted boolean, first_conversion_ts timestamp_ntz"""


class _IncrementalInput:
    """Persisted state for one join input: this batch's `new` rows plus those of earlier batches.

    The state is partitioned by month when `dated_by` is set.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        df: DataFrame,
        dated_by: str | None,
        batch_id: int,
    ):
        self._log = store.log(f"stream_state/{name}", dated_by=dated_by)
        self._label = batch_label(batch_id)
        self._log.compact(df.schema, self._label)
        self.new = self._log.append(df, self._label)

    def earlier(self, months: Column | None = None) -> DataFrame:
        return self._log.read(self.new.schema, self._label, months)

    def all(self, months: Column | None = None) -> DataFrame:
        return self._log.read(self.new.schema, months=months)


def _overlapping_actions(
    actions: _IncrementalInput, events: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return actions from earlier batches whose window overlaps the time range of `events`."""
    min_ts, max_ts = time_range(events, timestamp_col, timestamp_col)
    candidate_actions = actions.earlier(col(MONTH) >= month_key(min_ts))
    return candidate_actions.filter(
        (col("window_end") >= min_ts) & (col("executed_at") <= max_ts)
    )


def _filter_to_action_range(
    actions: DataFrame, events: _IncrementalInput, timestamp_col: str
) -> DataFrame:
    """Return the events within the overall time range of the action windows."""
    min_ts, max_ts = time_range(actions, "executed_at", "window_end")
    return events.all(col(MONTH).between(month_key(min_ts), month_key(max_ts))).filter(
        col(timestamp_col).between(min_ts, max_ts)
    )


def stream_conversion_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    windows: AttributionWindows = AttributionWindows(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join each action to the customer's orders within its tier's attribution window and return all matches."""
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    match_log = store.log("attributed_orders")

    def join_actions_to_orders(actions: DataFrame, orders: DataFrame) -> DataFrame:
        return interval_join(
            actions,
            orders,
            CUSTOMER,
            start="executed_at",
            end="window_end",
            at="order_ts",
        )

    def attribute_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_actions = batch_df.filter(isnotnull("action_id")).select(WINDOWED_COLUMNS)
        batch_orders = broadcast_if_small(
            batch_df.filter(isnotnull("order_id")).select(_ORDER_COLUMNS)
        )
        customer_orders = with_buyer(batch_orders, tables["shop_customers"]).select(
            "order_id", CUSTOMER, col(PURCHASED_AT).alias("order_ts")
        )
        actions, orders = run_concurrently(
            spark,
            lambda: _IncrementalInput(
                store, "attribution_actions", batch_actions, "window_end", batch_id
            ),
            lambda: _IncrementalInput(
                store, "attribution_orders", customer_orders, "order_ts", batch_id
            ),
        )
        match_dfs = [
            join_actions_to_orders(
                actions.new, _filter_to_action_range(actions.new, orders, "order_ts")
            )
        ]
        if batch_id > 0:
            match_dfs.append(
                join_actions_to_orders(
                    _overlapping_actions(actions, orders.new, "order_ts"), orders.new
                )
            )
        match_log.compact(_MATCH_SCHEMA, batch_label(batch_id))
        match_log.append(
            conform_to_schema(union_all(match_dfs), _MATCH_SCHEMA),
            batch_label(batch_id),
        )

    action_stream = get_valid_actions(
        tables.stream("retention_actions", pace.files_per_batch)
    )
    order_stream = tables.stream("shop_orders", pace.files_per_batch)
    input_streams = [
        with_attribution_window(action_stream, windows.days()).select(WINDOWED_COLUMNS),
        order_stream.select(_ORDER_COLUMNS),
    ]
    run_stream(
        union_all(input_streams), store, "conversion_attribution", attribute_batch, pace
    )
    return match_log.read(_MATCH_SCHEMA)


def _actions_to_evaluate(
    actions: _IncrementalInput,
    conversions: _IncrementalInput,
    max_event_times: _IncrementalInput,
) -> DataFrame:
    """Return actions that are new, were still open before this batch, or may be affected by a late conversion."""
    _, previous_max_ts = time_range(max_event_times.earlier(), "event_ts", "event_ts")
    was_closed = or_false(col("window_end") <= previous_max_ts)
    converted_customers = broadcast_if_small(
        conversions.new.select(CUSTOMER).distinct()
    )
    closed_actions = _overlapping_actions(actions, conversions.new, "event_ts").filter(
        was_closed
    )
    affected_actions = closed_actions.join(converted_customers, CUSTOMER, "left_semi")
    open_actions = actions.earlier(
        ~or_false(col(MONTH) < month_key(previous_max_ts))
    ).filter(~was_closed)
    return materialize(union_all([actions.new, open_actions, affected_actions]))


def stream_closed_evaluations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    windows: AttributionWindows = AttributionWindows(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Evaluate each action once the maximum event time reaches its window end, and return all evaluations.

    An evaluation is updated if a conversion within its window arrives late.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    table = UpsertTable(store, "settled_evaluations", _EVALUATION_SCHEMA, ["action_id"])

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_specs = {
            "evaluation_actions": (
                batch_df.filter(isnotnull("action_id")).select(WINDOWED_COLUMNS),
                "window_end",
            ),
            "evaluation_conversions": (
                batch_df.filter("converts").select(CUSTOMER, "event_ts"),
                "event_ts",
            ),
            "evaluation_clock": (
                batch_df.agg(F.max("event_ts").alias("event_ts")),
                None,
            ),
        }
        actions, conversions, max_event_times = run_concurrently(
            spark,
            *[
                partial(_IncrementalInput, store, name, *spec, batch_id)
                for name, spec in input_specs.items()
            ],
        )
        _, max_ts = time_range(max_event_times.all(), "event_ts", "event_ts")
        candidate_actions = (
            _actions_to_evaluate(actions, conversions, max_event_times)
            if batch_id > 0
            else actions.new
        )
        closed_actions = candidate_actions.filter(col("window_end") <= max_ts)
        evaluations = with_first_conversion(
            closed_actions,
            _filter_to_action_range(closed_actions, conversions, "event_ts"),
        )
        table.apply(
            evaluations.withColumn("converted", isnotnull("first_conversion_ts")),
            batch_id,
        )

    action_stream = get_valid_actions(
        tables.stream("retention_actions", pace.files_per_batch)
    )
    event_stream = tables.stream("retention_events", pace.files_per_batch)
    input_streams = [
        with_evaluation_window(action_stream, windows).select(WINDOWED_COLUMNS),
        event_stream.select(
            CUSTOMER, "event_ts", has_type(*CONVERSION_TYPES).alias("converts")
        ),
    ]
    run_stream(
        union_all(input_streams), store, "closed_evaluations", evaluate_batch, pace
    )
    return table.read()
