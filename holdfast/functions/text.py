"""Column expressions for cleaning and parsing raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, when

from holdfast.functions.values import ColumnOrName, as_column

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def first_non_blank(*columns: ColumnOrName) -> Column:
    """Return the first non-blank value, with surrounding spaces trimmed."""
    return coalesce(*[nullif(trim(column), lit("")) for column in columns])


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, or return null. A plain cast would also accept 'NaN', '1d' or '0x1p3'."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
