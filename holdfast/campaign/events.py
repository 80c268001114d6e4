"""The event log of customer responses and tracked sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from holdfast.columns import CUSTOMER
from holdfast.functions.time import as_utc
from holdfast.operators.frames import conform_to_schema, time_range
from holdfast.sources.store import Store, month_range_filter
from holdfast.sources.tables import SCHEMAS, Tables, require_columns

EVENT_LOG = "retention_events"
CONVERSION_TYPES = ("converted", "purchase", "coupon_used")

# Events appended by jobs have no `id`. A callback is identified by `request_id` and `event_index`.
_LOG_SCHEMA = SCHEMAS[EVENT_LOG] + ", request_id bigint, event_index int"


def has_type(*event_types: str) -> Column:
    """Match `event_type` case-insensitively against `event_types`, which must be lowercase."""
    return lower("event_type").isin(*event_types)


def extract_conversion_times(events: DataFrame) -> DataFrame:
    """Return the customer and time of each conversion, normalizing `event_ts` to a UTC timestamp."""
    require_columns(events, (CUSTOMER, "event_type", "event_ts"), "the event log")
    event_ts = as_utc("event_ts", events.schema["event_ts"].dataType)
    return (
        events.filter(has_type(*CONVERSION_TYPES))
        .select(CUSTOMER, event_ts.alias("event_ts"))
        .dropna()
    )


class EventLog:
    """The persisted event log. Reads include `base_events`, which are not copied into the store."""

    def __init__(self, store: Store, base_events: DataFrame):
        self._earlier = conform_to_schema(base_events, _LOG_SCHEMA)
        self._added = store.log(EVENT_LOG, dated_by="event_ts")

    def added(self, month_filter: Column | None = None) -> DataFrame:
        """Return the events appended by jobs."""
        return self._added.read(_LOG_SCHEMA, months=month_filter)

    def read(self) -> DataFrame:
        return self._earlier.unionByName(self.added())

    def around(self, df: DataFrame, ts_col: str) -> DataFrame:
        """Return the events within the time range spanned by `ts_col` in `df`."""
        appended = self.added(
            month_range_filter(df, ts_col) if self._added.exists() else None
        )
        return self._earlier.unionByName(appended).filter(
            col("event_ts").between(*time_range(df, ts_col, ts_col))
        )

    def append(self, events: DataFrame) -> DataFrame:
        """Append events as one atomic batch and return them as stored."""
        self._added.compact(_LOG_SCHEMA)
        return self._added.append(conform_to_schema(events, _LOG_SCHEMA))


def full_event_log(tables: Tables, store: Store) -> DataFrame:
    """Return the union of the input events and those that jobs have appended to the output."""
    return EventLog(store, tables[EVENT_LOG]).read()
