"""Stored governance configuration shared by the dispatch, the audit and the agent.

It is a small key-value table of strings: the `ContactPolicy` fields in upper case, the
operator override and a comma-separated list of blocked dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, make_dt_interval

from holdfast.errors import ConfigurationError
from holdfast.functions.tiers import by_tier
from holdfast.functions.time import midnight
from holdfast.operators.frames import constant_frame
from holdfast.sources.store import PublishedTable, Store

OVERRIDE = "HUMAN_OVERRIDE_STATE"
BLOCKLIST = "DISPATCH_BLOCKLIST_DATES"
PAUSED = "execution_paused"
BLOCKED_DATE = "dispatch_blocklist_date"


@dataclass(frozen=True)
class ContactPolicy:
    """Send caps per local day and tier, and the send window in local time."""

    daily_cap_high: int = 600
    daily_cap_medium: int = 1200
    daily_cap_low: int = 2000
    window_start: time = time(9)
    window_end: time = time(20)
    utc_offset_hours: float = -3.0

    def __post_init__(self):
        if self.window_start >= self.window_end:
            raise ConfigurationError("the send window must start before it ends")

    def daily_cap(self) -> Column:
        return by_tier(self.daily_cap_high, self.daily_cap_medium, self.daily_cap_low)

    def local(self, timestamp: Column) -> Column:
        return timestamp + make_dt_interval(mins=lit(round(self.utc_offset_hours * 60)))

    def is_in_window(self, timestamp: Column) -> Column:
        """Check whether `timestamp` is in the send window (start inclusive, end exclusive)."""
        local_ts = self.local(timestamp)
        seconds = (local_ts - midnight(local_ts.cast("date"))).cast("long")
        start, end = (
            timedelta(
                hours=bound.hour, minutes=bound.minute, seconds=bound.second
            ).seconds
            for bound in (self.window_start, self.window_end)
        )
        return (seconds >= start) & (seconds < end)


_DEFAULTS = {
    name.upper(): str(value) for name, value in asdict(ContactPolicy()).items()
}


def parse_dates(dates_csv: str) -> list[date]:
    """Parse a comma-separated list into sorted, distinct dates, ignoring padding and blank entries."""
    entries = {entry.strip() for entry in dates_csv.split(",")} - {""}
    try:
        return sorted(map(date.fromisoformat, entries))
    except ValueError as error:
        raise ConfigurationError(f"'{dates_csv}' is not a list of dates") from error


def _get_config_table(store: Store) -> PublishedTable:
    return store.table("governance_config", format="json")


@dataclass(frozen=True)
class Configuration:
    """Governance settings. Keys missing from `stored` fall back to their defaults."""

    stored: Mapping[str, str]

    @classmethod
    def read(cls, store: Store) -> Configuration:
        table = _get_config_table(store)
        return cls(
            dict(table.read("key string, value string").collect())
            if table.exists()
            else {}
        )

    @classmethod
    def update(cls, store: Store, **changes: str) -> Configuration:
        """Upsert `changes` and defaults for missing keys. Nothing is written if a value is invalid."""
        valid_keys = [*_DEFAULTS, OVERRIDE, BLOCKLIST]
        if not changes.keys() <= set(valid_keys):
            raise ConfigurationError(f"the key must be one of {', '.join(valid_keys)}")
        current = cls.read(store)
        updated = cls({**_DEFAULTS, **current.stored, **changes})
        updated.policy()
        updated.blocklist()
        if updated != current:
            rows = [
                {"key": key, "value": value} for key, value in updated.stored.items()
            ]
            _get_config_table(store).publish(constant_frame(store.spark, rows))
        return updated

    def policy(self) -> ContactPolicy:
        fields = asdict(ContactPolicy())
        for name, default in fields.items():
            raw_value = self.stored.get(name.upper(), str(default))
            try:
                fields[name] = (
                    time.fromisoformat(raw_value)
                    if isinstance(default, time)
                    else type(default)(raw_value)
                )
            except ValueError as error:
                raise ConfigurationError(
                    f"'{raw_value}' is no value for {name.upper()}"
                ) from error
        return ContactPolicy(**fields)

    def override(self) -> str | None:
        return self.stored.get(OVERRIDE, "").strip() or None

    def blocklist(self) -> list[date]:
        return parse_dates(self.stored.get(BLOCKLIST, ""))

    def hold(self, send_date: date) -> str | None:
        """Return the reason code if operators have paused sending or blocked `send_date`, else None."""
        if self.override() == PAUSED:
            return PAUSED
        return BLOCKED_DATE if send_date in self.blocklist() else None


def set_configuration(
    spark: SparkSession, output_dir: str, key: str, value: str
) -> DataFrame:
    """Set one value in the stored governance configuration and return the full configuration.

    HUMAN_OVERRIDE_STATE pauses all sending while it is `execution_paused`; an empty value clears it.
    """
    store = Store(spark, output_dir)
    Configuration.update(store, **{key: value})
    return _get_config_table(store).read("key string, value string")
