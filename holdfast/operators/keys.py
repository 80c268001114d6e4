"""Deduplication by key and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, max_by, min_by, struct

from holdfast.errors import InvalidDataError
from holdfast.functions.values import ColumnOrName, as_column
from holdfast.operators.frames import union_sections


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    selected_row = agg_func(non_key_struct, struct(*map(as_column, order))).alias(
        "_row"
    )
    return (
        df.groupBy(*keys).agg(selected_row).select(*keys, "_row.*").select(*df.columns)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key by `order`. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, min_by, order)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the last row per key by `order`; see `keep_first`."""
    return _deduplicate_by_key(df, keys, max_by, order)


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise `InvalidDataError` with an example key if any key is duplicated."""
    duplicate_key = (
        df.groupBy(*keys).count().filter(col("count") > 1).select(*keys).first()
    )
    if duplicate_key is not None:
        raise InvalidDataError(
            f"{description} repeats the key {duplicate_key.asDict()}"
        )


def require_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], description: str
) -> None:
    """Raise `InvalidDataError` with an example key unless both sides have the same keys, each exactly once."""
    tagged = union_sections({"left": left.select(*keys), "right": right.select(*keys)})
    is_left = col("section") == "left"
    is_one_to_one = (count_if(is_left) == 1) & (count_if(~is_left) == 1)
    mismatch = (
        tagged.groupBy(*keys)
        .agg(is_one_to_one.alias("matched"))
        .filter(~col("matched"))
        .first()
    )
    if mismatch is not None:
        example = {key: mismatch[key] for key in keys}
        raise InvalidDataError(
            f"{description} do not match one to one, for example at {example}"
        )
