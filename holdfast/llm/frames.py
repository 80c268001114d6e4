"""Shared Spark helpers for corpus operators: document keys, result columns, salted joins and checkpointing."""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    explode,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from holdfast.errors import ConfigurationError
from holdfast.session import materialize

DOCUMENT_KEY = ["id_hash", "text_hash"]
DOCUMENT_KEY_SCHEMA = "id_hash int, text_hash bigint"

_SALT_BUCKETS = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = Lock()


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigurationError(message)


def document_key(names: Sequence[str] = DOCUMENT_KEY) -> list[Column]:
    """Build a 96-bit composite key from the hashes of `doc_id` and `text`.

    The key distinguishes rows even when IDs are null or duplicated. Barring hash collisions, rows
    share a key only if both their ID and text are equal.
    """
    return [
        hash_expr.alias(name)
        for hash_expr, name in zip(
            (F.hash("doc_id"), xxhash64("text")), names, strict=True
        )
    ]


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while existing_names.intersection(names):
        names = [f"{name}_" for name in names]
    return list(names)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    (temp_col,) = unique_column_names(df, "_record")
    with_struct = df.select("*", struct_expr.alias(temp_col))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return materialize(df_with_cleanup)


def _lane(salt_columns: Sequence[str | Column]) -> Column:
    return pmod(F.hash(*salt_columns), lit(_SALT_BUCKETS))


def salt_bitmask(*salt_columns: str | Column) -> Column:
    """Aggregate the salt buckets that a group's `salt_columns` hash to into a bitmask for `salted_join`."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _lane(salt_columns))
    ).alias("lanes")


def salted_join(
    df: DataFrame,
    aggregates: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join `df` with its per-key aggregates, using salting to handle skewed keys.

    Rows are salted into 64 buckets. `aggregates` must include `salt_bitmask(*salt_columns)`, so each
    aggregate row is replicated only to the buckets that contain its key, and hot keys need not be
    known in advance. Adaptive query execution can still split an oversized bucket.
    """
    (bucket_col,) = unique_column_names(df, "_lane")
    used_buckets = F.filter(
        lit(list(range(_SALT_BUCKETS))), lambda bucket: getbit("lanes", bucket) == 1
    )
    salted_aggregates = aggregates.withColumn(bucket_col, explode(used_buckets)).drop(
        "lanes"
    )
    return (
        df.withColumn(bucket_col, _lane(salt_columns))
        .join(salted_aggregates, [*join_keys, bucket_col], how)
        .drop(bucket_col)
    )
