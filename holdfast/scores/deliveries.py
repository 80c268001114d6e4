"""Data quality checks for prediction deliveries. A delivery is all feed rows with the same `run_date_tag`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    struct,
    upper,
    when,
)

from holdfast.columns import CUSTOMER, RUN_TAG, SCORE, SNAPSHOT, TIER
from holdfast.functions.tiers import TIERS
from holdfast.functions.time import (
    micros_between,
    parse_compact_date,
    timestamp_literal,
)
from holdfast.functions.values import or_false
from holdfast.operators.joins import broadcast_if_small
from holdfast.scores.feed import ROW_ID, is_probability
from holdfast.sources.tables import Tables

MAX_AGE_HOURS = 48
DEFAULT_CHECK_TIME = datetime(2026, 5, 3, 12)

_MICROS_PER_HOUR = 3_600_000_000


def check_deliveries(
    feed: DataFrame, checked_at: datetime, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Return one row per delivery with error counts and validity and staleness flags.

    Null tiers and duplicate customers do not fail validation, though duplicates are counted.
    Unknown tier names are only aggregated if the caller selects that column.
    """
    tier = upper(TIER)
    age_hours = (
        micros_between(F.max("written_at"), timestamp_literal(checked_at))
        / _MICROS_PER_HOUR
    )
    invalid_scores = count_if(~or_false(is_probability()))
    unknown_tiers = array_sort(collect_set(when(~tier.isin(*TIERS), tier)))
    unknown_tier_rows = count_if(~tier.isin(*TIERS))
    invalid_keys = count_if(parse_compact_date("snapshot_key").isNull())
    return feed.groupBy(RUN_TAG).agg(
        count("*").alias("rows_n"),
        invalid_scores.alias("invalid_scores"),
        unknown_tiers.alias("unknown_tiers"),
        unknown_tier_rows.alias("unknown_tier_rows"),
        invalid_keys.alias("bad_snapshot_keys"),
        (count("*") - count_distinct(CUSTOMER, "snapshot_key")).alias("duplicate_rows"),
        (invalid_scores + unknown_tier_rows + invalid_keys == 0).alias("content_ok"),
        age_hours.alias("age_hours"),
        (age_hours > max_age_hours).alias("stale"),
    )


def score_feed_validation(
    spark: SparkSession,
    input_dir: str,
    checked_at: datetime = DEFAULT_CHECK_TIME,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Check every delivery for valid scores, tiers, keys and freshness before it is loaded."""
    return check_deliveries(
        Tables(spark, input_dir)["score_feed"], checked_at, max_age_hours
    ).drop("unknown_tier_rows")


def score_run_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare customers and scores between the first and last run of each rescored snapshot."""
    feed = Tables(spark, input_dir)["score_feed"]
    run_cols = ("first_run", "last_run")
    rescored = (
        feed.groupBy(SNAPSHOT, RUN_TAG)
        .count()
        .groupBy(SNAPSHOT)
        .agg(F.min(RUN_TAG).alias("first_run"), F.max(RUN_TAG).alias("last_run"))
        .filter(col("first_run") != col("last_run"))
    )

    def get_earliest_row(run_col: str) -> Column:
        return F.min(when(col(RUN_TAG) == col(run_col), struct(ROW_ID, SCORE)))

    customer_scores = (
        feed.join(broadcast_if_small(rescored), SNAPSHOT)
        .filter(col(RUN_TAG).isin(*map(col, run_cols)))
        .groupBy(SNAPSHOT, *run_cols, CUSTOMER)
        .agg(
            get_earliest_row("first_run").alias("first"),
            get_earliest_row("last_run").alias("last"),
        )
    )
    first, last = col("first"), col("last")
    in_both = first.isNotNull() & last.isNotNull()
    abs_diff = when(
        is_probability(first[SCORE]) & is_probability(last[SCORE]),
        F.abs(first[SCORE] - last[SCORE]),
    )
    return customer_scores.groupBy(SNAPSHOT, *run_cols).agg(
        count_if(in_both).alias("in_both"),
        count_if(last.isNull()).alias("only_first"),
        count_if(first.isNull()).alias("only_last"),
        bool_and(in_both).alias("same_keys"),
        count_if(abs_diff > 0).alias("changed_scores"),
        F.max(abs_diff).alias("max_abs_diff"),
        avg(abs_diff).alias("mean_abs_diff"),
    )
