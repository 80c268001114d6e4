"""Reports that run each corpus operator with its production parameters on a directory of tables.

The directory contains `documents` (doc_id, text, lang), `pages` (page_id, url) and `benchmark`
(item_id, text). The reports return counts and digests; the underlying operators return the full text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from holdfast.llm.byte_repeats import cut_repeated_bytes
from holdfast.llm.chosen_path import SimilarityConfig
from holdfast.llm.decontamination import find_benchmark_items
from holdfast.llm.frames import require
from holdfast.llm.language import identify_language, train_language_model
from holdfast.llm.near_duplicates import find_near_duplicate_groups
from holdfast.llm.packing import tokenize_and_split, pack_pieces
from holdfast.llm.passages import cut_repeated_passages
from holdfast.llm.quality import BASE_RULES, evaluate_quality
from holdfast.llm.shards import ShardLayout, concatenate_documents, write_shards
from holdfast.llm.tokens import count_tokens
from holdfast.llm.urls import apply_url_rules
from holdfast.operators.frames import constant_frame
from holdfast.session import scratch_folder
from holdfast.sources.tables import Tables

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048
SEQUENCE_TOKENS = 4096
END_ID = 2
PASSAGE_WORDS = 35
REPEAT_BYTES = 400

URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)


def _read_documents(spark: SparkSession, input_dir: str, *extra_cols: str) -> DataFrame:
    return (
        Tables(spark, input_dir)
        .stored("documents")
        .select("doc_id", "text", *extra_cols)
    )


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(
        bool(directory), f"name the folder of {TOKENIZER_FILE}, or set TOKENIZER_DIR"
    )
    return os.path.join(directory, TOKENIZER_FILE)


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context limit."""
    return count_tokens(
        _read_documents(spark, input_dir), _tokenizer_path(tokenizer_dir)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def training_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards, and return an index of sequence locations.

    `output_dir` defaults to a new scratch directory under the shared directory.
    """
    layout = ShardLayout(SEQUENCE_TOKENS, pad_id=END_ID)
    sequences = concatenate_documents(
        _read_documents(spark, input_dir),
        _tokenizer_path(tokenizer_dir),
        layout,
        END_ID,
    )
    return write_shards(sequences, output_dir or scratch_folder(spark), layout)


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split, and predict the language of every document."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = _read_documents(spark, input_dir, "lang").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL; unmatched pages are allowed."""
    pages = Tables(spark, input_dir).stored("pages").select("page_id", "url")
    return apply_url_rules(pages, constant_frame(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 35 words, and return a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cut_repeated_passages(
        _read_documents(spark, input_dir), PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into sequences, and return each piece's position and token id checksum."""
    pieces = tokenize_and_split(
        docs, _tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(
        checksums, SEQUENCE_TOKENS, order=("doc_id", "start", "ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return the position of each piece."""
    return packing_report(_read_documents(spark, input_dir), tokenizer_dir)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and minimum edit distance."""
    return find_benchmark_items(
        _read_documents(spark, input_dir), Tables(spark, input_dir).stored("benchmark")
    ).select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        array_min("matches.distance").alias("edit_distance"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents at an 80% Jaccard threshold on 4-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        _read_documents(spark, input_dir), SimilarityConfig(shingle_words=4)
    )


def repeated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes, and return a digest of the remaining bytes."""
    return cut_repeated_bytes(_read_documents(spark, input_dir), REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and all standard rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    return evaluate_quality(_read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


REPORTS = (
    quality_verdicts,
    language_predictions,
    url_verdicts,
    near_duplicates,
    repeated_passages,
    repeated_bytes,
    benchmark_contamination,
    token_counts,
    packed_pieces,
    training_shards,
)
