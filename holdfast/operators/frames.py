"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    first,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from holdfast.functions.values import ColumnOrName


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def with_missing_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast columns to their types in `schema`, adding missing columns as nulls."""
    existing_columns = set(df.columns)

    def cast_field(field: StructField) -> Column:
        source = f"`{field.name}`" if field.name in existing_columns else "NULL"
        return expr(f"CAST({source} AS {field.dataType.simpleString()})")

    return df.withColumns(
        {field.name: cast_field(field) for field in _to_struct_type(schema)}
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Return `df` with exactly the columns and types of `schema`, filling missing columns with nulls."""
    struct_type = _to_struct_type(schema)
    return with_missing_columns(df, struct_type).select(struct_type.names)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def constants(record: Mapping[str, Any]) -> Column:
    """Build a struct from named literals or columns."""
    return struct(*[lit(value).alias(name) for name, value in record.items()])


def array_constant(values: Sequence, element_type: str) -> Column:
    """Build an array of any length from a single literal instead of one expression per value."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that repeats each row once per record of literals or columns."""
    return inline(array(*map(constants, records)))


def constant_frame(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals without starting Python workers."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def melt(
    df: DataFrame,
    id_cols: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    variable_col: str,
) -> DataFrame:
    """Unpivot numeric columns into rows, with the column name in `variable_col` and its value in `value`."""
    records = [
        {variable_col: column, "value": col(column).cast("double")}
        for column in value_cols
    ]
    return df.select(*id_cols, explode_records(records))


def repartition_by_row_count(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_task: range,
    cores: int = 0,
) -> DataFrame:
    """Repartition `row_count` rows by `keys` before work that is expensive relative to its input size.

    By default Spark would size the partitions by bytes. This targets one partition for each of
    `cores` (default: all), adjusted to keep the rows in each task within `rows_per_task`.
    """
    cores = cores or df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(cores, row_count // rows_per_task.start),
        math.ceil(row_count / rows_per_task.stop),
    )
    return df.repartition(num_partitions, *keys)


def insert_after(df: DataFrame, after_col: str, column: Column) -> DataFrame:
    """Insert a named column immediately after `after_col`."""
    position = df.columns.index(after_col) + 1
    return df.select(*df.columns[:position], column, *df.columns[position:])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sections(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with different schemas into one export, labeled by a leading `section` column."""
    return union_all(
        df.select(lit(name).alias("section"), "*") for name, df in tables.items()
    )


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with different columns and at most one row each into exactly one row."""
    unioned = union_all(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def collect_as_array(
    summary: DataFrame, output_col: str, order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate a small summary into one array of structs, for use as a section of a JSON report.

    The array is sorted by `order` and then by all columns.
    """
    sortable_row = struct(*order, struct(*summary.columns).alias("_row"))
    return summary.agg(sort_array(collect_list(sortable_row))["_row"].alias(output_col))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable on any DataFrame."""
    return df.agg(aggregate).scalar()


def time_range(df: DataFrame, start: str, end: str) -> tuple[Column, Column]:
    """Return the earliest `start` and the latest `end` as literals, to allow predicate pushdown.

    If `df` is empty, both are null, so a range filter matches nothing. The bounds are collected as
    strings because Spark supports a wider range of timestamps than Python.
    """
    bounds = df.agg(F.min(start).cast("string"), F.max(end).cast("string")).first()
    earliest, latest = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return earliest, latest


def filter_to_latest(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum value of `column`."""
    return df.filter(col(column) == scalar_aggregate(df, F.max(column)))
