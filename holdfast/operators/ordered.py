"""Running sums, row numbers and quartiles over groups of any size.

A standard window sends an entire group to one task. Here the rows are range-partitioned by both
group and sort keys, which splits a large group evenly across partitions. Each partition computes
its own window, and aggregates from earlier partitions of the same group are propagated through
a carry-over table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    first,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from holdfast.functions.values import ColumnOrName, or_zero
from holdfast.session import materialize

_PARTITION_ID = "_slice"
_BOUNDARY_PARTITION_ID = "_ends_part"


def with_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
    latest: Mapping[str, ColumnOrName] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates to each row, computed by `order` within its group.

    Each mapping goes from an output column to its input. `sums` are cumulative sums including the
    current row, `totals` are group totals, and `latest` forward-fills the last non-null value.
    `previous` and `following` are the lag and lead values. Only the inputs of `latest` may be null.
    `order` should be unique, since tied rows cannot be split across partitions.
    """
    sums, totals, latest, previous, following = (
        mapping or {} for mapping in (sums, totals, latest, previous, following)
    )
    first_values = {f"_first_{name}": value for name, value in following.items()}
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    local_window = Window.partitionBy(_PARTITION_ID, *group_keys).orderBy(*order)
    running_window = local_window.rowsBetween(start, 0)
    total_window = local_window.rowsBetween(start, end)
    partitioned = df.repartitionByRange(*group_keys, *order).withColumn(
        _PARTITION_ID, spark_partition_id()
    )
    # Spark samples the range boundaries, so materialize to give both consumers below the same partitioning.
    local_aggregates = materialize(
        partitioned.withColumns(
            {
                **{
                    name: F.sum(value).over(running_window)
                    for name, value in sums.items()
                },
                **{
                    name: F.sum(value).over(total_window)
                    for name, value in totals.items()
                },
                **{
                    name: last(value, True).over(running_window)
                    for name, value in latest.items()
                },
                **{
                    name: lag(value).over(local_window)
                    for name, value in previous.items()
                },
                **{
                    name: lead(value).over(local_window)
                    for name, value in following.items()
                },
                **{
                    name: first(value).over(running_window)
                    for name, value in first_values.items()
                },
                _BOUNDARY_PARTITION_ID: lead(_PARTITION_ID).over(local_window).isNull(),
            }
        )
    )

    boundary_window = Window.partitionBy(_BOUNDARY_PARTITION_ID, *group_keys).orderBy(
        _PARTITION_ID
    )
    preceding_partitions = boundary_window.rowsBetween(start, -1)
    all_partitions = boundary_window.rowsBetween(start, end)
    carry_struct = struct(
        *[F.sum(name).over(preceding_partitions).alias(name) for name in sums],
        *[F.sum(name).over(all_partitions).alias(name) for name in totals],
        *[last(name, True).over(preceding_partitions).alias(name) for name in latest],
        *[
            lag(value).over(boundary_window).alias(name)
            for name, value in previous.items()
        ],
        *[
            lead(f"_first_{name}").over(boundary_window).alias(name)
            for name in following
        ],
    )
    required_columns = dict.fromkeys(
        [
            _PARTITION_ID,
            _BOUNDARY_PARTITION_ID,
            *group_keys,
            *sums,
            *totals,
            *latest,
            *previous.values(),
            *first_values,
        ]
    )
    join_key = struct(_PARTITION_ID, *group_keys)
    carry_df = (
        _boundary_groups(
            local_aggregates.filter(_BOUNDARY_PARTITION_ID).select(*required_columns),
            group_keys,
        )
        .select(
            join_key.alias("_part"),
            carry_struct.alias("_carried"),
            count("*").over(all_partitions).alias("_parts"),
        )
        .filter(col("_parts") > 1)
    )

    carry = col("_carried")
    return (
        local_aggregates.join(broadcast(carry_df), join_key == col("_part"), "left")
        .withColumns(
            {
                **{name: col(name) + or_zero(carry[name]) for name in sums},
                **{name: coalesce(carry[name], name) for name in totals},
                **{
                    name: coalesce(name, carry[name])
                    for name in (*latest, *previous, *following)
                },
            }
        )
        .drop(_PARTITION_ID, _BOUNDARY_PARTITION_ID, *first_values, *carry_df.columns)
    )


def _boundary_groups(last_rows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Keep each partition's first and last group, the only ones that can span partitions.

    `last_rows` has one row per partition and group.
    """
    if not group_keys:
        return last_rows
    boundary_rows = [
        agg_func(struct(*last_rows.columns), struct(*group_keys))
        for agg_func in (min_by, max_by)
    ]
    return (
        last_rows.groupBy(_PARTITION_ID)
        .agg(array_distinct(array(*boundary_rows)).alias("_outer"))
        .select(inline("_outer"))
    )


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as a bigint column."""
    return with_running_aggregates(df, group_keys, order, sums={name: lit(1)})


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in the int column `name`.

    For limits up to `windowGroupLimitThreshold`, Spark keeps only each task's top rows before the shuffle.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(df, group_keys, order, name)
    return ranked.filter(col(name) <= limit).withColumn(name, col(name).cast("int"))


def quartile_of(position: Column, size: Column) -> Column:
    """Return the quartile (1 to 4) of `position`, with cut points interpolated over 1..size."""
    return greatest(lit(1), ceil(try_divide(4 * (position - 1), size - 1))).cast("int")


def with_quartile_band(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    labels: Sequence[str],
) -> DataFrame:
    """Label each row with its quartile within its group, ranked by `order`."""
    one = lit(1)
    ranked = with_running_aggregates(
        df, group_keys, order, sums={"_position": one}, totals={"_size": one}
    )
    label = element_at(lit(list(labels)), quartile_of(col("_position"), col("_size")))
    return ranked.withColumn(name, label).drop("_position", "_size")
