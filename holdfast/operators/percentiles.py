"""Exact, linearly interpolated percentiles over groups of any size.

The built-in `percentile` buffers all distinct values of a group in a single task's memory.
This module counts the values, ranks them with a distributed sort, and aggregates only the two
values around each target position. Positions are computed with integer arithmetic, so a
percentile that falls on a value is exactly that value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, floor, lit, when

from holdfast.operators.frames import melt
from holdfast.operators.ordered import with_running_aggregates


def percentiles_from_counts(
    counts: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the `percentile` for each group and `pct`, given value counts (`value`, `rows_n`)."""
    ranked = with_running_aggregates(
        counts.select(*group_cols, "value", "rows_n"),
        group_cols,
        ["value"],
        sums={"rows_up_to": "rows_n"},
        totals={"group_rows": "rows_n"},
    )
    return percentiles_from_ranked(ranked, group_cols, percents)


def percentiles_from_ranked(
    ranked: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Like `percentiles_from_counts`, with `rows_up_to` (cumulative count) and `group_rows` precomputed."""
    position_x100 = (col("group_rows") - 1) * col("pct")
    with_positions = ranked.withColumn("pct", explode(lit(list(percents)))).withColumns(
        {
            "below": floor(position_x100 / 100),
            "above": ceil(position_x100 / 100),
            "fraction": position_x100 % 100 / 100,
        }
    )
    first_index = col("rows_up_to") - col("rows_n")
    last_index = col("rows_up_to") - 1
    low, high = F.min("value"), F.max("value")
    interpolated = when(low == high, low).otherwise(
        low + (high - low) * F.max("fraction")
    )
    return (
        with_positions.filter(
            (first_index <= col("above")) & (last_index >= col("below"))
        )
        .groupBy(*group_cols, "pct")
        .agg(interpolated.alias("percentile"))
    )


def percentiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return the `percentile` of `column` for each group and `pct`, ignoring nulls."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_cols, col(column).cast("double").alias("value"))
        .agg(count("*").alias("rows_n"))
    )
    return percentiles_from_counts(counts, group_cols, percents)


def percentile_columns(
    df: DataFrame, group_cols: Sequence[str], specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Return one row per group with a column for each `name: (input column, percent)`, in a single pass."""
    columns = sorted({column for column, _ in specs.values()})
    percents = sorted({percent for _, percent in specs.values()})
    percentiles_df = percentiles(
        melt(df, group_cols, columns, "_of"), [*group_cols, "_of"], "value", percents
    )

    def select_percentile(column: str, percent: int):
        matches_spec = (col("_of") == column) & (col("pct") == percent)
        return F.max(when(matches_spec, col("percentile")))

    return percentiles_df.groupBy(*group_cols).agg(
        *[select_percentile(*spec).alias(name) for name, spec in specs.items()]
    )
