"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    extract,
    floor,
    length,
    lit,
    make_date,
    make_dt_interval,
    month,
    pmod,
    replace,
    trunc,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import DataType, StringType, TimestampType

from holdfast.functions.values import ColumnOrName, as_column, to_indicator, lookup

MICROS_PER_DAY = 86_400_000_000

_EPOCH = datetime(1970, 1, 1)
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ZONE_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_INSTANT = rf"\A{_ISO_DATE}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|{_ZONE_OFFSET})?\z"


def timestamp_literal(moment: datetime) -> Column:
    """Return `moment` as a UTC literal. Naive datetimes are assumed to be in UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that a retried task writes the same value."""
    return timestamp_literal(datetime.now(timezone.utc))


def midnight(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def month_start(moment: ColumnOrName) -> Column:
    return trunc(as_column(moment).cast("date"), "month")


def ceil_to_day(moment: ColumnOrName) -> Column:
    """Round `moment` up to a date. A timestamp at exactly midnight keeps its date."""
    day = as_column(moment).cast("date")
    return date_add(day, to_indicator(as_column(moment) > midnight(day)))


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since the start of year 0, so differences are in calendar months."""
    return year(day) * 12 + month(day) - 1


def month_from_number(number: ColumnOrName) -> Column:
    """Convert a `month_number` to the first day of that month."""
    number = as_column(number)
    return make_date(floor(number / 12).cast("int"), pmod(number, lit(12)) + 1, lit(1))


def plus_days(moment: ColumnOrName, days: ColumnOrName | int) -> Column:
    """Add the given number of 24-hour days to `moment`."""
    return as_column(moment) + make_dt_interval(
        lit(days) if isinstance(days, int) else days
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def epoch_micros(moment: ColumnOrName) -> Column:
    return micros_between(timestamp_literal(_EPOCH), moment)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional days."""
    return micros_between(start, end) / MICROS_PER_DAY


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in complete 24-hour days."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("int")


def compact_date(day: ColumnOrName) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(as_column(day).cast("string"), lit("-"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyyMMdd format, returning null if it is invalid."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(length(text) == 8, parse_iso_date(iso_text))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp to whole seconds in UTC, or return null. A missing offset means UTC."""
    text = as_column(text)
    minutes = text.substr(-5, 2).try_cast("int") * 60 + text.substr(-2, 2).try_cast(
        "int"
    )
    utc_offset_minutes = lookup(text.substr(-6, 1), {"+": minutes, "-": -minutes}, 0)
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    return when(
        text.rlike(_ISO_INSTANT), local_time - make_dt_interval(mins=utc_offset_minutes)
    )


def as_utc(moment: ColumnOrName, source_type: DataType) -> Column:
    """Convert a string, date or either timestamp type to a UTC `timestamp_ntz`, or null if invalid."""
    moment = as_column(moment)
    if isinstance(source_type, TimestampType):
        seconds = (unix_micros(moment).cast("decimal(18,0)") / 1_000_000).cast(
            "decimal(18,6)"
        )
        return timestamp_literal(_EPOCH) + make_dt_interval(secs=seconds)
    if isinstance(source_type, StringType):
        return coalesce(parse_instant(moment), midnight(parse_iso_date(moment)))
    return moment.cast("timestamp_ntz")
