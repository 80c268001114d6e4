"""Ingest push provider callbacks into the event log.

A request contains either a list of callbacks or a single callback object. It is accepted or
rejected as a whole, so the provider can safely retry it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    isnotnull,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from holdfast.campaign.events import EventLog
from holdfast.columns import CUSTOMER, RUN_TAG
from holdfast.functions.text import first_non_blank
from holdfast.functions.time import parse_instant
from holdfast.functions.values import first_match, or_zero
from holdfast.operators.keys import keep_first
from holdfast.runs import DEFAULT_RUN_DATE, run_tag
from holdfast.session import run_concurrently, materialize, meanwhile
from holdfast.sources.requests import (
    NOT_AN_OBJECT,
    REQUEST_KEY,
    accepted_requests,
    parse_json,
    rejected_requests,
    parse_request_bodies,
    text_fields,
)
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

MESSAGE_ID = "provider_message_id"
CALLBACK_KEY = [MESSAGE_ID, "event_type", "event_ts"]

_EVENT_POSITION_COLUMNS = ["request_id", "event_index"]

# Source callback fields for each column, in order of precedence.
_FIELD_ALIASES = {
    CUSTOMER: ("external_user_id", "customer_unique_id", "external_id"),
    "event_type": ("event", "event_type"),
    "event_ts": ("event_time", "occurred_at", "timestamp"),
    MESSAGE_ID: ("notification_id", "id", "provider_message_id"),
    RUN_TAG: ("run_date_tag",),
}
_FIELDS = [field for aliases in _FIELD_ALIASES.values() for field in aliases]


def _resolve_aliases(callback: Column) -> Column:
    return struct(
        *[
            first_non_blank(*[callback[field] for field in aliases]).alias(name)
            for name, aliases in _FIELD_ALIASES.items()
        ]
    )


def _normalize_callback(callback: Column, raw_json: Column, default_tag: str) -> Column:
    return struct(
        callback[CUSTOMER].alias(CUSTOMER),
        lower(callback["event_type"]).alias("event_type"),
        parse_instant(callback["event_ts"]).alias("event_ts"),
        callback[MESSAGE_ID].alias(MESSAGE_ID),
        coalesce(callback[RUN_TAG], lit(default_tag)).alias(RUN_TAG),
        lit("push").alias("channel"),
        raw_json.alias("metadata"),
    )


def parse_push_requests(requests: DataFrame, default_tag: str) -> DataFrame:
    """Return one row per push request with its normalized `events` or a rejection `reason`."""
    fields_ddl = text_fields(_FIELDS)
    bodies = parse_request_bodies(
        requests, "push_events", f"events array<struct<{fields_ddl}>>, {fields_ddl}"
    )
    parsed = col("parsed")
    has_event_list = parsed["events"].isNotNull()

    # Each body is parsed only once more, to extract the raw event JSON or confirm `events` is absent.
    def parse_events_as(data_type: str) -> Column:
        return parse_json("body", f"events {data_type}")["events"]

    is_single_callback = (
        first_non_blank(parsed["event"]).isNotNull()
        & parse_events_as("string").isNull()
    )
    unpacked = bodies.withColumns(
        {
            "callbacks": coalesce(
                parsed["events"], array(parsed.dropFields("events", "end_marker"))
            ),
            "raw": first_match(
                (has_event_list, parse_events_as("array<string>")),
                (is_single_callback, array("body")),
            ),
        }
    )
    events = zip_with(
        transform("callbacks", _resolve_aliases),
        "raw",
        lambda callback, raw_json: _normalize_callback(callback, raw_json, default_tag),
    )

    def any_event_missing(field_name: str) -> Column:
        return exists("events", lambda event: event[field_name].isNull())

    reason = first_match(
        (parsed.isNull(), NOT_AN_OBJECT),
        (or_zero(array_size("events")) == 0, "no_list_of_event_objects"),
        (any_event_missing(CUSTOMER), "event_without_customer"),
        (any_event_missing("event_type"), "event_without_type"),
        (any_event_missing("event_ts"), "event_without_valid_time"),
    )
    validated = unpacked.withColumn("events", events).withColumn("reason", reason)
    body_if_rejected = when(isnotnull("reason"), col("body")).alias("body")
    return validated.select(
        "request_id", "received_at", body_if_rejected, "events", "reason"
    )


def deduplicate_callbacks(received: DataFrame, logged: DataFrame) -> DataFrame:
    """Return the first occurrence of each callback that is not already in the log.

    Without a message id, a duplicate is indistinguishable from a separate event, so such callbacks
    are kept unless the same request was already ingested.
    """
    has_id = isnotnull(MESSAGE_ID)
    new_with_id = keep_first(
        received.filter(has_id), CALLBACK_KEY, _EVENT_POSITION_COLUMNS
    ).join(
        logged.filter(has_id).select(CALLBACK_KEY).distinct(), CALLBACK_KEY, "left_anti"
    )
    new_without_id = received.filter(~has_id).join(
        logged.filter(~has_id), _EVENT_POSITION_COLUMNS, "left_anti"
    )
    return new_with_id.unionByName(new_without_id)


def ingest_callbacks(
    requests: DataFrame, event_log: EventLog, store: Store, run_date: date
) -> DataFrame:
    """Append new callbacks to the log, quarantine rejected requests, and return the inserted events."""
    validated = materialize(parse_push_requests(requests, run_tag(run_date)))
    received = (
        accepted_requests(validated)
        .select("request_id", posexplode("events").alias("event_index", "event"))
        .select(*_EVENT_POSITION_COLUMNS, "event.*")
    )
    with meanwhile(
        store.spark,
        lambda: store.set_aside(
            "push_requests", rejected_requests(validated), REQUEST_KEY
        ),
    ):
        # Duplicates share an event timestamp, so only that time range of the log needs to be read.
        inserted = event_log.append(
            deduplicate_callbacks(received, event_log.around(received, "event_ts"))
        )
    received_count, inserted_count = run_concurrently(
        store.spark, received.count, inserted.count
    )
    store.report_counts(
        "push_event_ingest",
        received=received_count,
        inserted=inserted_count,
        duplicates=received_count - inserted_count,
    )
    return inserted


def push_event_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Parse, normalize and deduplicate push callbacks into the event log; return the new events.

    A missing run tag defaults to the tag for `run_date`. Each callback's raw JSON is stored as metadata.
    """
    tables = Tables(spark, input_dir)
    store = Store(spark, output_dir)
    event_log = EventLog(store, tables["retention_events"])
    inserted = ingest_callbacks(tables["service_requests"], event_log, store, run_date)
    return inserted.select(*_EVENT_POSITION_COLUMNS, *_FIELD_ALIASES, "channel")
