from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, random_text
from tests.support import collect_by_key

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "row", "version", "a.b"], pa.string()),
        "n_chars": pa.int64(),
    }
)


def write_corpus(directory, rows: list[tuple], benchmark_text: str) -> str:
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, SCHEMA), directory / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_each_stage_removes_expected_content(spark, tmp_path, store):
    rng = Random(1)
    clean_texts = [
        " the ".join(random_text(rng, 8) for _ in range(20)) for _ in range(5)
    ]
    passage = random_text(rng, 60)
    benchmark_text = random_text(rng, 20)
    rows = [
        (1, clean_texts[0]),
        (2, clean_texts[1]),
        (2, clean_texts[1]),
        (3, apply_random_edits(rng, clean_texts[1], 1)),
        (4, f"{clean_texts[2]} {passage}"),
        (5, f"{passage} {clean_texts[3]}"),
        (6, f"{clean_texts[4]} {benchmark_text}"),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, benchmark_text), store.root
    )

    outputs = [store.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(output.columns == SCHEMA.names for output in outputs)
    ids_by_stage = [
        sorted(row.doc_id for row in output.collect()) for output in outputs
    ]
    assert ids_by_stage == [
        [1, 2, 2, 3, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 5],
    ]
    assert collect_by_key(outputs[-1], "text", "n_chars") == {
        text: len(text) for text in clean_texts[:4]
    }
    assert sorted(row.doc_id for row in packed_df.collect()) == [1, 2, 4, 5]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "a b c d e f")).collect()
        == []
    )
