"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.sql_statements import build_statement
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "no\xa0break\u2003here\x85or\x1fhere",
    "İstanbul ΟΔΟΣ Straße e\u0301 ﬁn",
    "日本語のテキスト 😀 👩\u200d👩\u200d👧",
    "nul\0 nul \0",
    "  padded \n\n padded \r\n",
    "12345 ... 67,89",
)


def random_text(rng: Random, n_words: int, vocabulary: int = 10**6) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word-level deletions, insertions or substitutions to `text`."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        words[pos : pos + n_deleted] = [random_text(rng, 1)] * n_inserted
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's columns, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in names})


def sample_column(input_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{input_dir}/{table}.parquet")[column].to_pylist()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_statement(
    result_df: DataFrame, query_name: str, input_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{input_dir}/{table}.parquet'"
            )
        expected = connection.sql(build_statement(query_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall(), result_df.columns)
