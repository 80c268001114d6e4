"""Helpers for building small input tables and for comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.store import AppendLog, PublishedTable, Store
from holdfast.sources.tables import SCHEMAS
from holdfast.sql_statements import build_statement

_SPARK_TYPE_OF = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(input_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def append_input_file(input_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a part file to a table directory, so readers never see a partial write."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def purchase_tables(
    purchases: Iterable[tuple[str, datetime, float]],
) -> dict[str, list[dict]]:
    """Build order, customer and payment rows from (customer_unique_id, purchased_at, amount) tuples."""
    tables: dict[str, list[dict]] = {
        "shop_orders": [],
        "shop_customers": [],
        "order_payments": [],
    }
    for index, (customer_unique_id, purchased_at, amount) in enumerate(purchases):
        order_id = f"o{index:04}"
        customer_id = f"c{index:04}"
        tables["shop_orders"].append(
            {
                "order_id": order_id,
                "customer_id": customer_id,
                "order_purchase_timestamp": purchased_at,
            }
        )
        tables["shop_customers"].append(
            {"customer_id": customer_id, "customer_unique_id": customer_unique_id}
        )
        tables["order_payments"].append({"order_id": order_id, "payment_value": amount})
    return tables


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(output: str, after_write: bool = False) -> Iterator[None]:
    """Simulate a crash when the job writes `output`: before the commit, or just after if `after_write` is set."""
    original_write = AppendLog._write

    def write_with_injected_crash(self, df, path, *options):
        result = original_write(self, df, path, *options)
        if f"/{output}/" not in path:
            return result
        if not after_write:
            Path(path, "_SUCCESS").unlink()
        raise SimulatedCrash(f"stopped at {output}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"stopped at {output}"
    ):
        patch.setattr(AppendLog, "_write", write_with_injected_crash)
        patch.setattr(PublishedTable, "_write", write_with_injected_crash)
        yield


def report(store: Store, name: str, run_date: date | None = None) -> dict:
    """Read a single-row JSON report as a dict."""
    (row,) = collect_rows(store.table(name, run_date, "json").read())
    return row


def make_requests(endpoint: str, bodies: Iterable, first_id: int = 1) -> list[dict]:
    """Build service requests one hour apart in ID order. String bodies are passed through unchanged."""
    return [
        {
            "request_id": request_id,
            "received_at": parse_ts("2026-05-01") + timedelta(hours=request_id),
            "endpoint": endpoint,
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for request_id, body in enumerate(bodies, first_id)
    ]


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def statement_rows(name: str, input_dir: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(build_statement(name)).fetchall()


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def collect_by_key(df: DataFrame, key: str, column: str) -> dict:
    rows = df.select(key, column).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] for row in rows}


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    differences = scores[labels == 1, None] - scores[None, labels == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [f"{value:.5e}" for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], columns: list[str]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        cells = zip(columns, actual_row, expected_row, strict=True)
        mismatches = {name: (a, b) for name, a, b in cells if not _values_equal(a, b)}
        assert not mismatches, f"(actual, expected) {mismatches} in row {actual_row}"


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual.collect(), expected.collect(), actual.columns)


def assert_matches_statement(result: DataFrame, name: str, input_dir: str) -> None:
    """Assert that `result` matches the schema and rows of the SQL statement `name` run in DuckDB."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(build_statement(name))
        spark_types = [
            _SPARK_TYPE_OF.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(result.collect(), expected.fetchall(), result.columns)
