"""Job output storage: versioned tables and append-only logs.

Every write goes to a new directory and is committed only once Spark writes its `_SUCCESS`
marker. An interrupted job therefore never exposes partial results, even on object stores, and
nothing is ever overwritten or deleted. Each output supports one writer at a time.

    <root>/<name>/[run_date=2026-05-30/]version=000002/    the latest committed version is current
    <root>/<name>/load=000007[-<label>]/[month=202605/]    the log is the union of committed loads
    <root>/<name>/load=000009-since000005/                 compacted load superseding loads 5 to 8
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sequence, transform, trunc, year
from pyspark.sql.types import StructType

from holdfast.errors import MissingDataError
from holdfast.operators.frames import empty_frame
from holdfast.session import materialize, scratch_folder
from holdfast.sources import paths

log = logging.getLogger(__name__)

Schema = StructType | str

MONTH = "month"
MAX_LOADS = 50

_SUCCESS_MARKER = "_SUCCESS"
_LOAD_NAME_PATTERN = re.compile(r"load=(\d+)(?:-since(\d+))?[^/]*$")
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def month_key(moment: Column) -> Column:
    """Return the month partition value (yyyyMM) for a date or timestamp."""
    return year(moment) * 100 + F.month(moment)


def month_filter(day: date) -> Column:
    """Build an `AppendLog.read` partition filter for the month containing `day`."""
    return col(MONTH) == day.year * 100 + day.month


def month_range_filter(df: DataFrame, start: str, end: str | None = None) -> Column:
    """Build an `AppendLog.read` partition filter covering every row's `start` to `end` range.

    Only distinct month ranges are collected, so driver memory depends on the date span, not the row count.
    """
    start_month, end_month = (
        trunc(expr(bound).cast("date"), "month") for bound in (start, end or start)
    )
    month_ranges = df.select(
        transform(sequence(start_month, end_month, expr("INTERVAL 1 MONTH")), month_key)
    ).distinct()
    return col(MONTH).isin(
        sorted(
            {month for (months,) in month_ranges.collect() for month in months or ()}
        )
    )


@dataclass(frozen=True)
class _VersionedFolders:
    spark: SparkSession
    path: str
    format: str = "parquet"
    skip_malformed: bool = False

    def _complete(self, pattern: str) -> list[str]:
        markers = paths.glob_paths(
            self.spark, self.path, f"{pattern}/{_SUCCESS_MARKER}"
        )
        return [marker.rpartition("/")[0] for marker in markers]

    def _next(self, prefix: str) -> str:
        """Return the next numbered path, accounting for uncommitted directories left by interrupted jobs."""
        existing_folders = paths.glob_paths(self.spark, self.path, f"{prefix}=*")
        numbers = [
            int(folder.rpartition(f"/{prefix}=")[2].partition("-")[0])
            for folder in existing_folders
        ]
        return f"{self.path}/{prefix}={max(numbers, default=0) + 1:06d}"

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        options = {
            **_FORMAT_OPTIONS[self.format],
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.format(self.format).options(**options).partitionBy(*partition_by).save(
            folder
        )
        return self._read([folder], df.schema).select(
            *[f"`{name}`" for name in df.columns]
        )

    def _read(
        self, folders: Sequence[str], schema: Schema | None, **options: str
    ) -> DataFrame:
        reader = self.spark.read.format(self.format).options(
            **_FORMAT_OPTIONS[self.format]
        )
        mode = "DROPMALFORMED" if self.skip_malformed else "FAILFAST"
        return reader.load(
            [paths.escape_glob(folder) for folder in folders],
            schema=schema,
            mode=mode,
            **options,
        )


class PublishedTable(_VersionedFolders):
    """A table that is fully replaced on each publish. Previous versions are retained as backups."""

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return self._complete("version=*")

    def exists(self) -> bool:
        return bool(self.versions())

    def location(self, back: int = 0) -> str:
        """Return the path of the current version, or of the one `back` versions before it."""
        versions = self.versions()
        if len(versions) <= back:
            description = "earlier version" if back else "complete output"
            raise MissingDataError(f"there is no {description} at {self.path}")
        return versions[-1 - back]

    def read(self, schema: Schema | None = None, back: int = 0) -> DataFrame:
        return self._read([self.location(back)], schema)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` as the new current version and return it read back from storage."""
        return self._write(df, self._next("version"), partition_by)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new version path for a multi-part write, and commit it if the block succeeds."""
        folder = self._next("version")
        yield folder
        paths.touch(self.spark, f"{folder}/{_SUCCESS_MARKER}")


def _load_number_range(folder: str) -> range:
    number, since = _LOAD_NAME_PATTERN.search(folder).groups()
    return range(int(since or number), int(number) + 1)


@dataclass(frozen=True)
class AppendLog(_VersionedFolders):
    """An append-only table written in atomic loads.

    `dated_by` is a SQL expression for a row's date or timestamp. When set, every load is
    partitioned by month to allow partition pruning.
    """

    dated_by: str | None = None

    def loads(self) -> list[str]:
        """Return the paths of the committed loads that have not been superseded, oldest first."""
        active_loads = []
        for folder in sorted(
            self._complete("load=*"),
            key=lambda folder: -_load_number_range(folder).stop,
        ):
            if (
                not active_loads
                or _load_number_range(folder).stop
                <= _load_number_range(active_loads[-1]).start
            ):
                active_loads.append(folder)
        return active_loads[::-1]

    def exists(self) -> bool:
        return bool(self.loads())

    def read(
        self,
        schema: Schema | None = None,
        without_label: str | None = None,
        months: Column | None = None,
    ) -> DataFrame:
        """Read the log, optionally filtering by `months` and excluding the load labelled `without_label`.

        If there are no loads, return an empty DataFrame when `schema` is given and raise otherwise.
        """
        loads = self.loads()
        if without_label is not None:
            loads = [
                folder for folder in loads if not folder.endswith(f"-{without_label}")
            ]
        if loads:
            return self._rows(loads, schema, months)
        if schema is None:
            raise MissingDataError(f"there is no complete load at {self.path}")
        return empty_frame(self.spark, schema)

    def append(
        self, df: DataFrame, label: str | None = None, restates: bool = False
    ) -> DataFrame:
        """Append `df` as one load and return it read back from storage.

        Appends are idempotent per `label`. With `restates`, the load supersedes all previous loads.
        """
        if existing_loads := self._labelled(label):
            return self._rows(existing_loads, df.schema)
        return self._add(
            df, ("-since000000" if restates else "") + (f"-{label}" if label else "")
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows whose keys are not yet in the log. Keys must be unique and non-null.

        In a partitioned log the keys must also determine the date, as only the months in `df` are scanned.
        """
        if self.exists():
            self.compact(df.schema)
            df = materialize(df) if self.dated_by else df
            existing_keys = self.read(
                df.select(*keys).schema,
                months=self.dated_by and month_range_filter(df, self.dated_by),
            )
            df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        return self.append(df)

    def compact(
        self,
        schema: Schema,
        next_label: str | None = None,
        max_loads: int = MAX_LOADS,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the latest loads into one once the log reaches `max_loads`, unless `next_label` is already committed.

        Compaction is size-tiered: a load is included only if it covers no more loads than those
        after it combined, so each row is rewritten O(log n) times.
        """
        loads = self.loads()
        if len(loads) < max(max_loads, 2) or self._labelled(next_label):
            return
        end = _load_number_range(loads[-1]).stop
        while (
            len(loads) > 2
            and len(oldest_range := _load_number_range(loads[0]))
            > end - oldest_range.stop
        ):
            loads.pop(0)
        df = self._rows(loads, schema)
        self._add(
            (merge(df) if merge else df).hint("rebalance"),
            f"-since{_load_number_range(loads[0]).start:06d}",
        )

    def _labelled(self, label: str | None) -> list[str]:
        return self._complete(f"load=*-{label}") if label else []

    def _add(self, df: DataFrame, suffix: str) -> DataFrame:
        folder = self._next("load") + suffix
        if not self.dated_by:
            return self._write(df, folder)
        return self._write(
            df.withColumn(MONTH, month_key(expr(self.dated_by))), folder, [MONTH]
        ).drop(MONTH)

    def _rows(
        self, loads: Sequence[str], schema: Schema | None, months: Column | None = None
    ) -> DataFrame:
        df = self._read(loads, schema, basePath=self.path).drop("load")
        return (
            df.filter(months) if months is not None and MONTH in df.columns else df
        ).drop(MONTH)


class Store:
    """The root directory for job outputs. Defaults to a new directory under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.is_scratch = not output_dir
        self.root = str(output_dir).rstrip("/") if output_dir else scratch_folder(spark)

    def table(
        self, name: str, run_date: date | None = None, format: str = "parquet"
    ) -> PublishedTable:
        """Return the table `name`. Each run date is versioned separately, so a rerun replaces only that date."""
        partition_suffix = f"/run_date={run_date:%Y-%m-%d}" if run_date else ""
        return PublishedTable(
            self.spark, f"{self.root}/{name}{partition_suffix}", format
        )

    def log(
        self,
        name: str,
        format: str = "parquet",
        skip_malformed: bool = False,
        dated_by: str | None = None,
    ) -> AppendLog:
        return AppendLog(
            self.spark, f"{self.root}/{name}", format, skip_malformed, dated_by
        )

    def run_dates(self, name: str) -> list[date]:
        """Return the run dates for which `name` has a committed version, oldest first."""
        markers = paths.glob_paths(
            self.spark, f"{self.root}/{name}", f"run_date=*/version=*/{_SUCCESS_MARKER}"
        )
        folders = {marker.split("/")[-3] for marker in markers}
        return sorted(
            date.fromisoformat(folder.removeprefix("run_date=")) for folder in folders
        )

    def latest_run_date(self, name: str) -> date:
        run_dates = self.run_dates(name)
        if not run_dates:
            raise MissingDataError(f"{name} has never been published in {self.root}")
        return run_dates[-1]

    def report(
        self,
        name: str,
        df: DataFrame,
        run_date: date | None = None,
        format: str = "json",
    ) -> DataFrame:
        """Publish a summary as JSON or CSV, and return it with its original column types."""
        summary = materialize(df)
        self.table(name, run_date, format).publish(summary)
        return summary

    def report_counts(self, job: str, **counts: int) -> None:
        """Log a job's row counts and publish them as its latest run report."""
        log.info("%s: %s", job, ", ".join(f"{name}={n}" for name, n in counts.items()))
        count_columns = [lit(n).cast("long").alias(name) for name, n in counts.items()]
        report = self.spark.range(1, numPartitions=1).select(count_columns)
        self.table(f"run_reports/{job}", format="json").publish(report)

    def set_aside(
        self, name: str, rejected_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Quarantine rejected rows with their `reason` in `rejected/<name>`, skipping keys already logged."""
        return self.log(f"rejected/{name}").append_new(rejected_df, keys)
