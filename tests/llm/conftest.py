from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Copy the smallest sample corpus, appending the edge-case texts to its documents table."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "benchmark"):
        table = pq.read_table(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        if name == "documents":
            edge_case_rows = [
                {"doc_id": 10**6 + i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        pq.write_table(table, tmp_dir / f"{name}.parquet")
    return str(tmp_dir)
