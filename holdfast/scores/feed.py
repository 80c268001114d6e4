"""Filter and deduplicate the score feed, to which an external scorer appends complete deliveries.

Snapshots are sometimes redelivered or rescored. Jobs that need one prediction per customer
and snapshot keep the first one delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, upper, when

from holdfast.columns import CUSTOMER, CUSTOMER_SNAPSHOT, SCORE, SNAPSHOT, TARGET, TIER
from holdfast.errors import ConfigurationError
from holdfast.functions.tiers import TIERS
from holdfast.functions.values import ColumnOrName, as_column
from holdfast.operators.frames import filter_to_latest
from holdfast.operators.keys import keep_first

ROW_ID = "feed_row_id"
VERSION = "version_name"


def is_probability(score: ColumnOrName = SCORE) -> Column:
    return as_column(score).between(0.0, 1.0)


def known_outcome() -> Column:
    """Return `observed_target` if it is 0 or 1, otherwise null."""
    return when(col(TARGET).isin(0, 1), col(TARGET))


def labelled_scores(feed: DataFrame) -> DataFrame:
    """Return the rows with a valid score and an observed outcome, for model evaluation."""
    return feed.filter(is_probability() & col(TARGET).isin(0, 1))


def deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the first row per customer and snapshot, with its row ID and `columns`."""
    return keep_first(
        feed.select(*CUSTOMER_SNAPSHOT, ROW_ID, *columns), CUSTOMER_SNAPSHOT, [ROW_ID]
    )


def _filter_valid_predictions(feed: DataFrame) -> DataFrame:
    return feed.withColumn(TIER, upper(TIER)).filter(
        is_probability() & col(TIER).isin(*TIERS)
    )


def predictions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated predictions with a valid score and a known, upper-cased tier."""
    return deduplicate_feed(_filter_valid_predictions(feed), SCORE, TIER, *columns)


def latest_predictions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot's `predictions`, filtering first to avoid shuffling other snapshots."""
    return deduplicate_feed(
        filter_to_latest(_filter_valid_predictions(feed), SNAPSHOT),
        SCORE,
        TIER,
        *columns,
    )


def contactable_predictions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the `latest_predictions` for customers the scorer flagged as contactable."""
    latest = latest_predictions(feed, "send_action_flag", *columns)
    return latest.filter("send_action_flag").drop("send_action_flag")


def filter_predictions(
    df: DataFrame, customer: str | None, tier: str | None
) -> DataFrame:
    """Filter predictions by customer, tier or both. Pass None to skip a filter."""
    if customer is not None:
        df = df.filter(col(CUSTOMER) == customer)
    if tier is not None:
        if tier.upper() not in TIERS:
            raise ConfigurationError(
                f"tier must be one of {', '.join(TIERS)}, not '{tier}'"
            )
        df = df.filter(col(TIER) == tier.upper())
    return df


def sort_by_risk(df: DataFrame, limit: int | None) -> DataFrame:
    """Sort predictions by descending score, then by customer, returning at most `limit` rows if set."""
    if limit is not None and limit < 1:
        raise ConfigurationError(f"limit must be at least 1, not {limit}")
    ordered = df.orderBy(desc(SCORE), CUSTOMER)
    return ordered if limit is None else ordered.limit(limit)
