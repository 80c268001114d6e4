"""Verify that streaming jobs match batch results regardless of micro-batching, arrival order and restarts."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.jobs import JOBS
from holdfast.session import meanwhile
from holdfast.streaming.activity import trailing_windows
from holdfast.streaming.attribution import stream_closed_evaluations
from holdfast.streaming.events import (
    stream_daily_event_counts,
    stream_push_ingest,
    stream_sessions,
)
from holdfast.streaming.runner import TriggerConfig, UpsertTable
from tests.awkward_data import make_edge_case_tables
from tests.rows import make_action, make_event, with_log_ids
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    parse_ts,
    collect_by_key,
    append_input_file,
    make_requests,
    statement_rows,
    stopping_at,
)

# Job name -> (streaming source tables, output whose write is interrupted).
STREAMS = {
    "stream_daily_event_counts": (["retention_events"], "daily_event_counts"),
    "stream_sessions": (["retention_events"], "engagement_sessions"),
    "stream_trailing_activity": (["shop_orders"], "trailing_activity"),
    "stream_conversion_attribution": (
        ["retention_actions", "shop_orders"],
        "attributed_orders",
    ),
    "stream_closed_evaluations": (
        ["retention_actions", "retention_events"],
        "settled_evaluations",
    ),
}


def run_with_restarts(
    spark, job, input_dir: Path, store, streaming_tables: list[str], output_name: str
):
    """Run the job on three batches that each span the full time range, failing once after a write and once mid-write."""
    tables = make_edge_case_tables(seed=1)
    for table_name in tables.keys() - streaming_tables:
        append_input_file(input_dir, table_name, tables[table_name])

    def run_batch(batch_index: int):
        for table_name in streaming_tables:
            append_input_file(input_dir, table_name, tables[table_name][batch_index::3])
        return job(
            spark, str(input_dir), store.root, pace=TriggerConfig(files_per_batch=1)
        )

    run_batch(0)
    with stopping_at(output_name, after_write=True):
        run_batch(1)
    with stopping_at(output_name):
        run_batch(2)
    return job(spark, str(input_dir), store.root)


@pytest.mark.parametrize("name", STREAMS)
def test_late_data_and_restarts_do_not_change_result(
    spark, tmp_path, store, awkward_dir, name
):
    result = run_with_restarts(spark, JOBS[name], tmp_path, store, *STREAMS[name])
    assert_matches_statement(result, name, awkward_dir)


def test_each_callback_is_ingested_exactly_once(spark, tmp_path, store, awkward_dir):
    ingested_df = run_with_restarts(
        spark,
        stream_push_ingest,
        tmp_path,
        store,
        ["service_requests"],
        "retention_events",
    )
    expected = [
        (row[5], row[3], row[4])
        for row in statement_rows("push_event_ingest", awkward_dir)
    ]
    key_columns = ["provider_message_id", "event_type", "event_ts"]
    assert_same_rows(ingested_df.select(key_columns).collect(), expected, key_columns)
    assert collect_by_key(
        store.log("rejected/push_requests").read(), "request_id", "reason"
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, store):
    open_events = with_log_ids([make_event("ana", "opened", "2026-05-01")])
    append_input_file(tmp_path, "retention_events", open_events)

    def run_stream():
        return stream_daily_event_counts(
            spark, str(tmp_path), store.root, TriggerConfig(interval="200 milliseconds")
        )

    with meanwhile(spark, run_stream) as (future,):
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            append_input_file(tmp_path, "retention_events", open_events)
            # Wait twice: an in-flight trigger may have listed the directory before the new file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert collect_by_key(future.result(), "event_type", "events_n") == {"opened": 2}


def test_late_event_merges_two_sessions(spark, tmp_path, store):
    def ingest_and_get_sessions(*event_times: str) -> list[tuple]:
        append_input_file(
            tmp_path,
            "retention_events",
            with_log_ids(
                make_event("ana", "opened", f"2026-05-01 {t}") for t in event_times
            ),
        )
        rows = stream_sessions(spark, str(tmp_path), store.root).collect()
        return sorted((f"{row.session_start:%H:%M}", row.events_n) for row in rows)

    assert ingest_and_get_sessions("10:00", "11:00", "11:30:00.000001") == [
        ("10:00", 1),
        ("11:00", 1),
        ("11:30", 1),
    ]
    assert ingest_and_get_sessions("10:30", "09:45") == [("09:45", 4), ("11:30", 1)]


def test_evaluation_closes_at_window_end_and_is_updated_by_late_purchase(
    spark, tmp_path, store
):
    append_input_file(
        tmp_path,
        "retention_actions",
        with_log_ids([make_action("ana", "HIGH", "2026-05-01")]),
    )

    def ingest_and_get_evaluations(*events: dict) -> dict:
        append_input_file(tmp_path, "retention_events", with_log_ids(events))
        closed_df = stream_closed_evaluations(spark, str(tmp_path), store.root)
        return collect_by_key(closed_df, "action_id", "first_conversion_ts")

    assert ingest_and_get_evaluations() == {}
    assert ingest_and_get_evaluations(make_event("ben", "opened", "2026-05-14")) == {}
    assert ingest_and_get_evaluations(make_event("ben", "opened", "2026-05-15")) == {
        1: None
    }
    assert ingest_and_get_evaluations(make_event("ana", "purchase", "2026-05-03")) == {
        1: parse_ts("2026-05-03")
    }


@pytest.mark.parametrize("name", [*list(STREAMS)[1:], "stream_push_ingest"])
def test_micro_batch_prunes_unaffected_month_partitions(spark, tmp_path, store, name):
    def ingest_batch(record_id: int, day: str) -> None:
        push_event = {
            "event": "opened",
            "event_time": f"{day} 10:00:00",
            "external_id": "ana",
            "id": "n1",
        }
        order = {
            "order_id": str(record_id),
            "customer_id": "c",
            "order_purchase_timestamp": parse_ts(day),
        }
        events = [
            make_event("ana", event_type, day) for event_type in ("opened", "purchase")
        ] + [make_event("ben", "bounced", "2025-06-01")]
        append_input_file(
            tmp_path,
            "retention_actions",
            [make_action("ana", "HIGH", day, id=record_id)],
        )
        append_input_file(tmp_path, "retention_events", with_log_ids(events))
        append_input_file(tmp_path, "shop_orders", [order])
        append_input_file(
            tmp_path,
            "service_requests",
            make_requests("push_events", [push_event], record_id),
        )
        JOBS[name](spark, str(tmp_path), store.root)

    append_input_file(
        tmp_path, "shop_customers", [{"customer_id": "c", "customer_unique_id": "ana"}]
    )
    append_input_file(tmp_path, "order_payments", [])
    ingest_batch(1, "2025-01-02")
    old_files = list(Path(store.root).rglob("month=202501/*.parquet"))
    assert old_files
    # Corrupt the old partition's files so that the next batch fails if it reads any of them.
    for file in old_files:
        file.write_bytes(b"not parquet")
    ingest_batch(2, "2026-05-01")


def test_changelog_compaction_preserves_table_contents(spark, store):
    table = UpsertTable(store, "counts", "id bigint, batch int", ["id"], max_loads=2)
    for batch_id in (0, 1, 2, 2, 3):
        upserts_df = spark.range(batch_id, batch_id + 3).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        table.apply(
            upserts_df, batch_id, removed=spark.range(1) if batch_id == 1 else None
        )
    assert collect_by_key(table.read(), "id", "batch") == {1: 1, 2: 2, 3: 3, 4: 3, 5: 3}
    assert len(store.log("counts").loads()) == 2


def test_trailing_windows_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    orders = session.range(200_000).selectExpr(
        "string(id) AS customer_unique_id",
        "timestamp_ntz'2025-01-01 12:00:00' AS order_purchase_timestamp",
        "1D AS order_value",
    )
    partition_sizes = [
        row_count
        for _, row_count in trailing_windows(orders)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 200_000 * 30
    assert max(partition_sizes) < 110_000 * 30
