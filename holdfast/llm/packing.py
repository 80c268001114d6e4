"""Pack documents into fixed-length training sequences with little padding.

A document is split only if it is longer than a sequence. Spark computes a histogram of piece lengths,
a packing plan is built from it, and each piece is assigned a slot by its rank among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from holdfast.errors import InvalidDataError
from holdfast.llm.batches import to_binary_array, map_text_batches
from holdfast.llm.frames import require, stored
from holdfast.llm.packing_plan import Layout, plan_layouts
from holdfast.llm.ragged import Ragged, lengths_to_offsets, segment_ids, concat_ranges
from holdfast.llm.tokens import IDS_32, TOKENIZER_CHUNK_BYTES, load_encoder
from holdfast.operators.ordered import with_row_number

_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int, dtype: str = IDS_32
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of at most `window` tokens.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and
    `ids` (binary-encoded `dtype` values). A null or empty text yields one piece containing only
    `end_id`. Every row is treated as a document regardless of its id; other columns are dropped.
    """
    require(window >= 1, "a window holds at least one token")
    encode = load_encoder(tokenizer_path, end_id, dtype).encode

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        token_ids = encode(batch["text"], end_id)
        piece_counts = -(-token_ids.lengths // window)
        rows = segment_ids(piece_counts)
        starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(token_ids.lengths[rows] - starts, window)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_ids.lengths[rows],
            "ids": to_binary_array(
                Ragged(token_ids.values.astype(dtype), lengths_to_offsets(lengths))
            ),
        }

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_text_batches(
        texts, tokenize_batch, schema, chunk_bytes=TOKENIZER_CHUNK_BYTES
    )


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    length_bin = when(col("length").between(1, window), col("length")).otherwise(0)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise InvalidDataError(
            f"{histogram[0]} pieces have no length from 1 to {window}"
        )
    return histogram


def _build_placements(
    spark: SparkSession, layouts: Sequence[Layout], window: int
) -> DataFrame:
    """Build a lookup table from piece rank ranges to sequences and offsets, with one row per layout and length."""
    rows = []
    next_rank = [0] * (window + 1)
    sequence_id = 0
    for piece_counts, repeats in layouts:
        offset = 0
        for length, count in piece_counts.items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_PLACEMENT_FIELDS))


def pack_pieces(
    pieces: DataFrame,
    window: int,
    order: Sequence[str] = ("doc_id", "start"),
    depth: int = 3,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Raises `InvalidDataError` if a `length` is null or outside 1 to `window`. Pieces of equal length
    are assigned in `order`, nulls first, and duplicate rows each get their own slot. Empty input
    gives empty output. Existing columns are kept unless an output column has the same name.

    Only the histogram is collected for planning. Each layout exhausts a length or a packing strategy,
    so the broadcast plan has a few rows per possible length regardless of corpus size.
    """
    require(window >= 1 and depth >= 1, "the window and the depth must be at least 1")
    pieces = stored(pieces)
    placements = _build_placements(
        pieces.sparkSession,
        plan_layouts(_compute_length_histogram(pieces, window), depth),
        window,
    )
    wrapped = pieces.select(
        "length", struct(*order).alias("order"), struct("*").alias("piece")
    )
    ranked = with_row_number(wrapped, ["length"], ["order"], "n")
    relative_rank = col("n") - 1 - col("first_rank")
    assigned = ranked.join(broadcast(placements), "length").filter(
        (relative_rank >= 0) & (col("n") <= col("end_rank"))
    )
    return assigned.select(
        *[
            col("piece")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ],
        (
            col("first_sequence") + call_function("div", relative_rank, "per_sequence")
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per `sequence_id`, ready for `write_shards`."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    token_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(token_ids.alias("ids"))
