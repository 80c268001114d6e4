"""Run streaming queries that write to tables with exactly-once semantics.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. Unbounded state
is kept in tables on shared storage rather than on the executors. Each micro-batch labels its
appends with its batch ID, which makes replays after a restart idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from holdfast.operators.frames import conform_to_schema, union_all
from holdfast.operators.keys import keep_last
from holdfast.sources.store import MAX_LOADS, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default a job processes all available data and stops, which suits a daily schedule.

    With an `interval` such as "1 minute", it keeps running on a processing-time trigger.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def batch_label(batch_id: int) -> str:
    return f"batch{batch_id}"


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call `on_batch` for each micro-batch, resuming from the checkpoint `name` in the output directory."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class UpsertTable:
    """A keyed merge-on-read table backed by a changelog, so each batch writes only its changed rows.

    If `dated_by` is set, the table is partitioned by that column's month; its value must never change
    for a given key. The log is compacted whenever it reaches `max_loads` to keep reads fast.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
        max_loads: int = MAX_LOADS,
    ):
        self._log = store.log(name, dated_by=dated_by)
        self._keys = list(keys)
        self._max_loads = max_loads
        self._log_schema = f"{schema}, batch_id bigint, is_removed boolean"

    def exists(self) -> bool:
        return self._log.exists()

    def read(self, months: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by `months`. Key filters are pushed down below the merge."""
        changes = self._log.read(self._log_schema, months=months)
        latest_changes = (
            self._merged(changes) if len(self._log.loads()) > 1 else changes
        )
        return latest_changes.filter("NOT is_removed").drop("batch_id", "is_removed")

    def apply(
        self, upserts: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Write `upserts` and tombstones for the `removed` rows in one atomic load."""
        change_dfs = [upserts.withColumn("is_removed", lit(False))]
        if removed is not None:
            change_dfs.append(removed.withColumn("is_removed", lit(True)))
        changes = conform_to_schema(
            union_all(change_dfs).withColumn("batch_id", lit(batch_id)),
            self._log_schema,
        )
        self._log.compact(
            self._log_schema, batch_label(batch_id), self._max_loads, self._merged
        )
        self._log.append(changes, batch_label(batch_id))

    def _merged(self, changes: DataFrame) -> DataFrame:
        return keep_last(changes, self._keys, ["batch_id"])
