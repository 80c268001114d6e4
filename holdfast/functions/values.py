"""Column expressions for conditional logic, lookups and ratios."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def first_match(*rules: tuple[Column, Any], default: Any = None) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` rules, evaluated in order."""
    if not rules:
        return lit(default)
    case_expr = when(*rules[0])
    for condition, value in rules[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up each row's key in a small Python mapping."""
    key = as_column(key)
    return first_match(
        *[(key == map_key, value) for map_key, value in mapping.items()],
        default=default,
    )


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def or_false(condition: ColumnOrName) -> Column:
    return coalesce(condition, lit(False))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise 0."""
    return when(
        as_column(denominator) > 0, try_divide(numerator, denominator)
    ).otherwise(0.0)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def md5_bucket(text: ColumnOrName, num_buckets: int) -> Column:
    """Assign a hash bucket from the first eight hex digits of the MD5, reproducible across systems."""
    return (conv(substring(md5(text), 1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )
