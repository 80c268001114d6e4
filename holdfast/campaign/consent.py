"""Current and point-in-time opt-out status per customer and channel.

A customer's latest opt-out or opt-in on a channel determines the status. An opt-out on `all` blocks
every channel and can only be changed by events on `all`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from holdfast.campaign.events import full_event_log, has_type
from holdfast.columns import CUSTOMER
from holdfast.functions.values import or_false
from holdfast.operators.joins import as_of_join, broadcast_if_small
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables

OPT_OUTS = "opt_outs"
ALL_CHANNELS = "all"

_CONSENT_KEY = [CUSTOMER, "channel"]

# Ingested events have no id. They sort last on timestamp ties, and among them an opt-out takes precedence.
_MISSING_ID_SENTINEL = 2**63 - 1


def extract_consent_changes(events: DataFrame) -> DataFrame:
    """Convert each opt-out and opt-in event to a suppression row."""
    return events.filter(has_type("opt_out", "opt_in")).select(
        *_CONSENT_KEY,
        has_type("opt_out").alias("active"),
        col("event_ts").alias("created_at"),
        col("event_ts").alias("updated_at"),
        coalesce("id", lit(_MISSING_ID_SENTINEL)).alias("last_event_id"),
    )


def merge_suppressions(suppressions: DataFrame) -> DataFrame:
    """Return the latest state per customer and channel, regardless of row order or duplicates."""
    latest = F.max(struct("updated_at", "last_event_id", "active"))
    return suppressions.groupBy(_CONSENT_KEY).agg(
        when(col("channel") == ALL_CHANNELS, "all").otherwise("channel").alias("scope"),
        latest["active"].alias("active"),
        F.min("created_at").alias("created_at"),
        latest["updated_at"].alias("updated_at"),
        latest["last_event_id"].alias("last_event_id"),
    )


def load_suppressions(tables: Tables, store: Store) -> DataFrame:
    """Return the stored opt-out table merged with all logged events, including ingested callbacks."""
    changes = extract_consent_changes(full_event_log(tables, store))
    table = store.table(OPT_OUTS)
    return merge_suppressions(
        changes.unionByName(table.read(changes.schema)) if table.exists() else changes
    )


def with_allowed_channels(
    queue: DataFrame, channels: Column, suppressions: DataFrame | None
) -> DataFrame:
    """Add `allowed_channels` by removing the customer's suppressed channels from `channels`, preserving order."""
    if suppressions is None:
        return queue.withColumn("allowed_channels", channels)
    blocked_channels = (
        suppressions.filter("active")
        .groupBy(CUSTOMER)
        .agg(collect_set("channel").alias("blocked"))
    )
    allowed = F.filter(
        channels,
        lambda channel: ~or_false(
            arrays_overlap("blocked", array(channel, lit(ALL_CHANNELS)))
        ),
    )
    return (
        queue.join(blocked_channels, CUSTOMER, "left")
        .withColumn("allowed_channels", allowed)
        .drop("blocked")
    )


def find_opted_out_contacts(
    contacts: DataFrame, events: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return contacts whose customer had opted out of the `channel` strictly before `timestamp_col`."""
    changes = extract_consent_changes(events)
    opt_out_keys = broadcast_if_small(
        changes.filter("active").select(_CONSENT_KEY).distinct()
    )
    with_consent = as_of_join(
        contacts.join(opt_out_keys, _CONSENT_KEY, "left_semi"),
        changes,
        _CONSENT_KEY,
        at=timestamp_col,
        fact_time="updated_at",
        value=struct("last_event_id", "active"),
        name="consent",
        strict=True,
    )
    return with_consent.filter("consent.active").drop("consent")


def opt_out_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge opt-out and opt-in events into the suppression table, and return the table."""
    store = Store(spark, output_dir)
    return (
        store.table(OPT_OUTS)
        .publish(load_suppressions(Tables(spark, input_dir), store))
        .drop("last_event_id")
    )
