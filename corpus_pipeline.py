"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Every row is treated as a document, even if its `doc_id` is null or duplicated, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.passages import drop_repeated_passages
from holdfast.llm.quality import drop_low_quality
from holdfast.llm.queries import PASSAGE_WORDS, packing_report
from holdfast.session import scratch_folder
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a standard quality rule. Null or empty text counts as too short."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (80% similarity on 5-word shingles).

    A document with no words forms its own cluster.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages, and drop documents left with no words as a result.

    All other documents, including those with null or empty text, are unchanged.
    """
    return drop_repeated_passages(docs, PASSAGE_WORDS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null text never matches."""
    return drop_contaminated(docs, Tables(spark, sf_dir).stored("benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text contributes only its end token."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage's output is published as Parquet under the stage name and read back as the next stage's
    input. If `output_dir` is not set, a new directory under `spark.checkpoint.dir` is used.
    """
    store = Store(spark, output_dir or scratch_folder(spark))
    docs = Tables(spark, sf_dir).stored("documents")
    for name, stage in STAGES:
        docs = store.table(name).publish(stage(spark, docs, sf_dir))
    return docs
