from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from holdfast.errors import ConfigurationError, MissingDataError
from holdfast.session import CHECKPOINT_SETTING, shared_folder
from holdfast.sources.requests import request_fields
from holdfast.sources.store import Store, month_range_filter
from holdfast.sources.tables import Tables
from tests.support import (
    arrow_table,
    assert_same_frames,
    parse_ts,
    collect_by_key,
    make_requests,
    stopping_at,
)

MONDAY = date(2026, 5, 25)
TUESDAY = date(2026, 5, 26)


def test_error_reports_missing_table_or_columns(spark, tmp_path):
    payments = arrow_table("order_payments", []).drop_columns(
        ["payment_type", "payment_value"]
    )
    pq.write_table(payments, tmp_path / "order_payments.parquet")
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(MissingDataError, match="no table at .*shop_orders"):
        tables["shop_orders"]
    with pytest.raises(
        MissingDataError, match="order_payments lacks .*: payment_type, payment_value"
    ):
        tables["order_payments"]


def test_rerun_replaces_only_its_run_date_and_keeps_backup(spark, store):
    for run_date, row_count in [(MONDAY, 1), (TUESDAY, 2), (TUESDAY, 3)]:
        store.table("base", run_date).publish(spark.range(row_count))
    assert store.run_dates("base") == [MONDAY, TUESDAY]
    assert store.table("base", MONDAY).read().count() == 1
    assert store.table("base", TUESDAY).read().count() == 3
    assert store.table("base", TUESDAY).read(back=1).count() == 2


def test_uncommitted_writes_are_not_visible(spark, store):
    table = store.table("base")
    log = store.log("sends")
    table.publish(spark.range(1))
    with stopping_at("base"):
        table.publish(spark.range(2))
    with stopping_at("sends"):
        log.append(spark.range(2))
    assert (table.read().count(), log.read("id long").count()) == (1, 0)
    table.publish(spark.range(3))
    log.append(spark.range(3))
    assert (table.read().count(), log.read().count()) == (3, 3)


def test_log_appends_are_idempotent_by_key_and_label(spark, store):
    log = store.log("sends")
    assert log.append_new(spark.range(3), ["id"]).count() == 3
    assert log.append_new(spark.range(5), ["id"]).count() == 2
    log.append(spark.range(10, 12), "batch1")
    log.append(spark.range(20, 23), "batch11")
    assert log.append(spark.range(99), "batch1").count() == 2
    assert log.read().count() == 10
    assert log.read(without_label="batch1").count() == 8


def test_log_compacts_loads_and_prunes_month_partitions(spark, store):
    log = store.log("sends", dated_by="day")
    for batch_id in range(14):
        batch_df = spark.sql(
            f"SELECT {batch_id} AS id, make_date(2026, {batch_id % 12 + 1}, 9) AS day"
        )
        log.compact(batch_df.schema, f"batch{batch_id}", max_loads=4)
        log.append(batch_df, f"batch{batch_id}")
        assert len(log.loads()) <= 4
    assert sorted(row.id for row in log.read().collect()) == list(range(14))
    february_df = log.read(batch_df.schema, months=month_range_filter(batch_df, "day"))
    assert sorted(row.id for row in february_df.collect()) == [1, 13]
    assert re.search(
        r"PartitionFilters: \[[^]]*= 202602",
        february_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("format", ["json", "csv"])
def test_text_formats_round_trip(spark, store, format):
    rows = [
        (' a "b",\nc ', 0.1 + 0.2, parse_ts("2026-03-08 02:30:00.000001")),
        ("😀", None, None),
    ]
    df = spark.createDataFrame(rows, "text string, number double, moment timestamp_ntz")
    assert_same_frames(store.table("export", format=format).publish(df), df)


def test_malformed_json_is_skipped_only_when_enabled(store):
    load_dir = Path(store.root, "lines", "load=000001")
    load_dir.mkdir(parents=True)
    # The second line is intentionally truncated.
    (load_dir / "part.json").write_text('{"id": 1}\n{"id": \n')
    (load_dir / "_SUCCESS").touch()
    assert store.log("lines", "json", skip_malformed=True).read("id int").collect() == [
        (1,)
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        store.log("lines", "json").read("id int").collect()


def test_output_path_may_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out [new] {1}"))
    assert store.table("base", MONDAY).publish(spark.range(2)).count() == 2
    assert store.table("base", store.latest_run_date("base")).read().count() == 2


def test_unpublished_outputs_raise_missing_data_error(store):
    with pytest.raises(MissingDataError, match="no complete output"):
        store.table("base", MONDAY).read()
    with pytest.raises(MissingDataError, match="never been published"):
        store.latest_run_date("base")


def test_trial_runs_use_unique_directories_on_shared_storage(spark):
    first_store = Store(spark)
    second_store = Store(spark)
    assert first_store.root != second_store.root
    assert Path(first_store.root).parent == Path(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_request_body_must_be_single_valid_json_object(spark, input_of):
    # Synthetic request bodies that are intentionally invalid.
    invalid_bodies = [
        '{"a": "x"',
        '{"a": "x"} and',
        '{"a": "x"},{}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "null",
        "",
        None,
    ]
    invalid_bodies += [
        '{"a": "x"}],"closed":true} not json',
        '{"a": "x"}],"x":[1',
        '{"a": "x"},{"end_marker": ""}]',
        "7",
    ]
    bodies = [{"a": " x "}, {"a": 12}, {"a": "  "}, *invalid_bodies]
    requests = Tables(spark, input_of(service_requests=make_requests("test", bodies)))[
        "service_requests"
    ]
    parsed_df = request_fields(requests, "test", ["a"])
    assert collect_by_key(parsed_df.filter("reason IS NULL"), "request_id", "a") == {
        1: "x",
        2: "12",
    }
    assert collect_by_key(parsed_df.groupBy("reason").count(), "reason", "count") == {
        None: 2,
        "missing_a": 1,
        "body_is_not_a_json_object": len(invalid_bodies),
    }
