"""Parse and validate raw retention service requests, whose JSON bodies may be malformed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    sha2,
    size,
    when,
)

from holdfast.functions.text import first_non_blank
from holdfast.functions.values import first_match

REQUEST_KEY = ["request_id"]
REQUEST_ORDER = ["received_at", "request_id"]
NOT_AN_OBJECT = "body_is_not_a_json_object"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def text_fields(names: Sequence[str]) -> str:
    """Build a DDL field list that reads each field as a string, regardless of its JSON type."""
    return ", ".join(f"`{name}` string" for name in names)


def parse_json(json_col: Column | str, schema: str) -> Column:
    return from_json(json_col, schema, _STRICT_JSON)


def parse_request_bodies(requests: DataFrame, endpoint: str, fields: str) -> DataFrame:
    """Parse `fields` from requests to `endpoint` into `parsed`, null unless the body is exactly one JSON object.

    The parser stops after the first value and ignores trailing content. To detect this, the body is
    wrapped in an array with a sentinel appended, which must parse as the second and last element.
    The sentinel is the body's own SHA-256 hash, so the body cannot contain it.
    """
    sentinel = sha2("body", 256)
    values = parse_json(
        concat(lit("["), "body", lit(',{"end_marker":"'), "marker", lit('"}]')),
        f"array<struct<{fields}, end_marker string>>",
    )
    with_sentinel = requests.filter(col("endpoint") == endpoint).withColumn(
        "marker", sentinel
    )
    # Wrap the parse in a generator so it runs once per row instead of once per downstream filter.
    parsed = with_sentinel.withColumn("values", explode_outer(array(values)))
    is_single_value = (size("values") == 2) & (
        get("values", 1)["end_marker"] == col("marker")
    )
    return parsed.select(
        "request_id",
        "received_at",
        "body",
        when(is_single_value, get("values", 0)).alias("parsed"),
    )


def request_fields(
    requests: DataFrame,
    endpoint: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Extract each field into a trimmed column (null if blank) and set `reason` on invalid requests."""
    fields = [*required, *optional]
    values = {name: first_non_blank(col("parsed")[name]) for name in fields}
    reason = first_match(
        (col("parsed").isNull(), NOT_AN_OBJECT),
        *[(values[name].isNull(), f"missing_{name}") for name in required],
    )
    parsed = parse_request_bodies(requests, endpoint, text_fields(fields))
    return parsed.withColumns({**values, "reason": reason}).drop("parsed")


def reject_when(requests: DataFrame, *checks: tuple[Column, str]) -> DataFrame:
    """Set `reason` from the first failed check, preserving any existing rejection reason."""
    return requests.withColumn("reason", coalesce("reason", first_match(*checks)))


def accepted_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("reason").isNull()).drop("reason", "body")


def rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("reason").isNotNull()).select(
        "request_id", "received_at", "body", "reason"
    )
