"""Streaming jobs for campaign events: callback ingestion, daily counts and sessionization."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, lower

from holdfast.campaign.callbacks import CALLBACK_KEY, ingest_callbacks
from holdfast.campaign.events import EventLog, has_type
from holdfast.columns import CUSTOMER, RUN_TAG
from holdfast.functions.time import epoch_micros
from holdfast.functions.values import to_indicator, or_zero
from holdfast.operators.frames import time_range
from holdfast.runs import DEFAULT_RUN_DATE
from holdfast.session import materialize
from holdfast.sources.store import MONTH, Store, month_key
from holdfast.sources.tables import Tables
from holdfast.streaming.runner import TriggerConfig, UpsertTable, run_stream

SESSION_GAP = timedelta(minutes=30)

_COUNTS_SCHEMA = """
    event_date date, channel string, event_type string, events_n bigint, redemptions bigint,
    order_value_total decimal(20,2), last_event_ts timestamp_ntz"""
_SESSION_SCHEMA = """
    customer_unique_id string, session_start timestamp_ntz, session_end timestamp_ntz,
    events_n bigint, clicks_n bigint"""
_SESSION_KEY = [CUSTOMER, "session_end"]


def stream_push_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream push callbacks into the event log and return all ingested callbacks.

    Callbacks are deduplicated against the log itself, so duplicates are detected however late they arrive.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    event_log = EventLog(store, tables["retention_events"])

    def ingest_batch(requests: DataFrame, _batch_id: int) -> None:
        ingest_callbacks(requests, event_log, store, run_date)

    request_stream = tables.stream("service_requests", pace.files_per_batch)
    run_stream(
        request_stream.filter(col("endpoint") == "push_events"),
        store,
        "push_ingest",
        ingest_batch,
        pace,
    )
    callbacks = event_log.added().filter(isnotnull("request_id"))
    return callbacks.select(*CALLBACK_KEY, "channel", CUSTOMER, RUN_TAG)


def stream_daily_event_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return running event counts by day, channel and event type.

    The state holds only one row per group, so it can stay in Spark's state store without eviction.
    """
    store = Store(spark, output_dir)
    table = UpsertTable(
        store,
        "daily_event_counts",
        _COUNTS_SCHEMA,
        ["event_date", "channel", "event_type"],
    )
    counts = (
        Tables(spark, input_dir)
        .stream("retention_events", pace.files_per_batch)
        .groupBy(
            col("event_ts").cast("date").alias("event_date"),
            "channel",
            lower("event_type").alias("event_type"),
        )
        .agg(
            count("*").alias("events_n"),
            count_if("coupon_redeemed").alias("redemptions"),
            or_zero(F.sum("order_value")).alias("order_value_total"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when the batch is consumed, so materialize it even if it was already written.
        table.apply(materialize(batch_df), batch_id)

    run_stream(counts, store, "daily_event_counts", upsert_batch, pace, "update")
    return table.read()


def session_fragments(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into one partial session per customer and time bucket of length `gap`.

    This bounds the rows per customer by the time span, regardless of event volume.
    """
    time_bucket = floor(epoch_micros("event_ts") / (gap // timedelta(microseconds=1)))
    return (
        events.groupBy(CUSTOMER, time_bucket.alias("slot"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("events_n"),
            count_if(has_type("clicked")).alias("clicks_n"),
        )
        .drop("slot")
    )


def merge_sessions(fragments: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `gap` apart."""
    customer_window = Window.partitionBy(CUSTOMER).orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "after_break", to_indicator(col("session_start") > previous_max_end + gap)
        )
        .withColumn("session", F.sum("after_break").over(customer_window))
        .groupBy(CUSTOMER, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events_n").alias("events_n"),
            F.sum("clicks_n").alias("clicks_n"),
        )
        .drop("session")
    )


def stream_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each customer's opens and clicks with a 30-minute inactivity gap, and return the sessions.

    A late event can extend a session or merge two sessions; the superseded rows are then deleted.
    """
    store = Store(spark, output_dir)
    table = UpsertTable(
        store,
        "engagement_sessions",
        _SESSION_SCHEMA,
        _SESSION_KEY,
        dated_by="session_end",
    )

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        fragments = session_fragments(events, SESSION_GAP)
        if not table.exists():
            table.apply(merge_sessions(fragments, SESSION_GAP), batch_id)
            return
        # An event cannot affect a session that ended more than SESSION_GAP before it.
        fragments = materialize(fragments)
        min_ts, _ = time_range(fragments, "session_start", "session_end")
        recent_sessions = table.read(col(MONTH) >= month_key(min_ts - SESSION_GAP))
        candidate_sessions = recent_sessions.filter(
            col("session_end") >= min_ts - SESSION_GAP
        )
        existing_sessions = materialize(
            candidate_sessions.join(
                fragments.select(CUSTOMER).distinct(), CUSTOMER, "left_semi"
            )
        )
        merged_sessions = materialize(
            merge_sessions(existing_sessions.unionByName(fragments), SESSION_GAP)
        )
        table.apply(
            merged_sessions.subtract(existing_sessions),
            batch_id,
            existing_sessions.join(merged_sessions, _SESSION_KEY, "left_anti"),
        )

    event_stream = Tables(spark, input_dir).stream(
        "retention_events", pace.files_per_batch
    )
    engagement_stream = event_stream.filter(has_type("opened", "clicked")).select(
        CUSTOMER, "event_type", "event_ts"
    )
    run_stream(engagement_stream, store, "engagement_sessions", upsert_batch, pace)
    return table.read()
