"""Temporal joins, and size checks for broadcasts and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)

from holdfast.functions.values import ColumnOrName, as_column
from holdfast.operators.frames import union_all
from holdfast.operators.ordered import with_running_aggregates
from holdfast.session import materialize

BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Materialize a narrow DataFrame and mark it for broadcast if it has at most `row_limit` rows.

    Otherwise the join shuffles it. Materializing leaves no aggregate between that shuffle and
    the join, which Spark requires in order to split a skewed partition on the other side.
    """
    df = materialize(df)
    return broadcast(df) if df.count() <= row_limit else df


def split_hot_keys(
    df: DataFrame, key: str, row_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of keys with at most `row_limit` rows and rows of hot keys (None if there are none)."""
    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > row_limit).select(key)
    )
    return split_by_keys(df, hot_keys, hot_keys.count())


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows that do not match `keys_df` and rows that do (None if `key_count` is 0)."""
    if key_count == 0:
        return df, None
    if key_count <= BROADCAST_ROW_LIMIT:
        keys_df = broadcast(keys_df)
    return df.join(keys_df, keys_df.columns, "left_anti"), df.join(
        keys_df, keys_df.columns, "left_semi"
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    at: ColumnOrName,
    fact_time: str,
    value: ColumnOrName,
    name: str,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add column `name` with the `value` of the nearest fact for each row's key, or null if there is none.

    The nearest fact is the last one at or before `at`, with ties broken by the greatest value.
    With `forward` it is the first one at or after `at`, with ties broken by the smallest value.
    `strict` excludes facts at exactly that time. Join keys and timestamps must not be null.

    Rows and facts are unioned into one timeline instead of being joined, so the work is linear
    even for a key that is heavily skewed on both sides.
    """
    deduplicated_facts = facts.groupBy(*keys, col(fact_time).alias("_at")).agg(
        (F.min if forward else F.max)(value).alias("_value"),
        lit(True).alias("_is_fact"),
    )
    # Salt with a row hash so that rows with the same key and timestamp can span several partitions.
    probe_rows = df.withColumns(
        {"_at": as_column(at), "_is_fact": lit(False), "_spread": xxhash64(*df.columns)}
    )
    order = [
        desc("_at") if forward else asc("_at"),
        asc("_is_fact") if strict else desc("_is_fact"),
        "_spread",
    ]
    timeline = with_running_aggregates(
        union_all([probe_rows, deduplicated_facts]),
        keys,
        order,
        latest={name: "_value"},
    )
    return timeline.filter(~col("_is_fact")).select(*df.columns, name)


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    *,
    start: str,
    end: str,
    at: str,
    bucket_days: int = 14,
    lane_points: int = 2_000,
) -> DataFrame:
    """Join each interval to the points with the same key between `start` and `end`, inclusive.

    The join key includes a time bucket, so a point is only compared with the intervals that
    overlap its bucket. If a key has more than `lane_points` points in a bucket, those points are
    salted, and only that bucket's intervals are replicated for each salt value.
    """

    def to_time_bucket(time_col: str) -> Column:
        return floor(unix_date(col(time_col).cast("date")) / bucket_days)

    bucket_keys = [key, "_bucket"]
    bucketed_points = points.withColumn("_bucket", to_time_bucket(at))
    bucketed_intervals = intervals.withColumn(
        "_bucket", explode(sequence(to_time_bucket(start), to_time_bucket(end)))
    )
    hot_buckets = broadcast_if_small(
        bucketed_points.groupBy(bucket_keys)
        .agg(ceil(count("*") / lane_points).alias("_lanes"))
        .filter("_lanes > 1")
    )
    num_salts = coalesce("_lanes", lit(1))
    point_salt = pmod(xxhash64(*points.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        bucketed_intervals.join(hot_buckets, bucket_keys, "left")
        .select(*bucketed_intervals.columns, all_salts.alias("_lane"))
        .join(
            bucketed_points.join(hot_buckets, bucket_keys, "left").withColumn(
                "_lane", point_salt
            ),
            [*bucket_keys, "_lane"],
        )
        .filter(col(at).between(col(start), col(end)))
        .drop("_bucket", "_lanes", "_lane")
    )
