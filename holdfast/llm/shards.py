"""Write and read binary shards of token ids, stored in training order.

    <directory>/shard-00000000.bin    `shard_size` sequences of exactly `window` ids, with no header
    <directory>/manifest.json         the layout; written last, so it serves as the completion marker

The sequence in slot n is sequence n mod `shard_size` of shard n div `shard_size`. Reads are
sequential, and a reader needs only the slot number to resume. File I/O uses pyarrow's file systems,
which support shared mounts, HDFS and the common object stores.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from holdfast.errors import AlreadyPublishedError, InvalidDataError, MissingDataError
from holdfast.llm.batches import chunks
from holdfast.llm.frames import require, stored
from holdfast.llm.tokens import IDS_16, IDS_32, TOKENIZER_CHUNK_BYTES, binary_encoder
from holdfast.llm.words import mix64
from holdfast.operators.frames import empty_frame, repartition_by_row_count, union_all
from holdfast.operators.joins import broadcast_if_small, split_hot_keys
from holdfast.operators.ordered import with_running_aggregates
from holdfast.sources.paths import qualify_path

INDEX_SCHEMA = "sequence_id bigint, slot bigint, shard bigint, byte_offset bigint, n_tokens bigint, ids_crc32 bigint"

_MANIFEST = "manifest.json"
_FEISTEL_ROUNDS = 8
_STREAMS_PER_TASK = 100


def feistel_permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map `indices` through a pseudorandom permutation of `range(count)` determined by `key`.

    A balanced Feistel network permutes a domain rounded up to the next power of four. Cycle walking
    brings out-of-range values back below `count`, in fewer than four iterations on average.
    """
    half_bits = max((count - 1).bit_length() + 1, 2) // 2
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The layout of sequences in shard files. `dtype` is the numpy dtype string of a token id."""

    window: int = 4096
    pad_id: int = 0
    dtype: str = IDS_16
    shard_size: int = 2048
    key: str = "epoch-0"

    def __post_init__(self):
        require(
            self.window >= 1 and self.shard_size >= 1,
            "the window and the shard size must be at least 1",
        )
        require(
            self.dtype in (IDS_16, IDS_32), f"ids are stored as {IDS_16} or {IDS_32}"
        )
        require(
            0 <= self.pad_id <= np.iinfo(self.dtype).max,
            f"the pad id does not fit {self.dtype}",
        )

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.window * self.id_bytes

    def padded(self, ids: bytes) -> bytes:
        return (
            ids
            + np.full(
                self.window - len(ids) // self.id_bytes, self.pad_id, self.dtype
            ).tobytes()
        )


class _ShardDirectory:
    def __init__(self, uri: str):
        self._files, self._path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def has(self, name: str) -> bool:
        return self._files.get_file_info(f"{self._path}/{name}").is_file

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._path}/{name}")

    def write(self, name: str, parts: Iterable[bytes]) -> None:
        """Write a file atomically, even if two task attempts write it concurrently."""
        self._files.create_dir(self._path)
        temp_path = f"{self._path}/.{name}.{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for part in parts:
                stream.write(part)
        self._files.move(temp_path, f"{self._path}/{name}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def _with_shuffle_hash(docs: DataFrame, n_docs: int, docs_per_stream: int) -> DataFrame:
    """Return each `text` with `draw`, the hash that determines its stream and sort order.

    Duplicate rows hash to the same value. For hot ids with more rows than a stream should hold,
    duplicates are counted and regenerated across tasks, and each hash is salted with its copy index.
    """
    hashed_docs = docs.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("doc_id", "text").alias("draw"),
        "text",
    )
    regular_docs, hot_docs = split_hot_keys(hashed_docs, "id_hash", docs_per_stream)
    if hot_docs is None:
        return regular_docs
    range_starts = sequence(lit(0), col("count") - 1, lit(docs_per_stream))
    copy_indices = sequence("first", least(col("first") + docs_per_stream, "count") - 1)
    copy_ranges = (
        hot_docs.groupBy(hot_docs.columns)
        .count()
        .withColumn("first", explode(range_starts))
    )
    repartitioned = repartition_by_row_count(
        copy_ranges,
        ["draw", "first"],
        n_docs,
        range(docs_per_stream, _STREAMS_PER_TASK * docs_per_stream),
    )
    salted_docs = repartitioned.withColumn("copy", explode(copy_indices)).withColumn(
        "draw", xxhash64("draw", "copy")
    )
    return regular_docs.unionByName(salted_docs.select(regular_docs.columns))


def concatenate_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: ShardLayout,
    end_id: int,
    docs_per_stream: int = 1024,
) -> DataFrame:
    """Concatenate the tokens of all texts, each followed by `end_id`, and split them into sequences.

    The result has a zero-based `sequence_id` and `ids`. Documents are hash-partitioned into streams
    of about `docs_per_stream`, and only the last sequence of a stream can be shorter than the window.
    The result therefore depends only on the rows, not on their order or partitioning.

    Null text is treated as empty, and an empty table produces no sequences. Every row is a document,
    even with a null or duplicate id; small groups of duplicate rows stay adjacent, while large groups
    are distributed across streams. Other columns are dropped.
    """
    require(docs_per_stream >= 1, "a stream holds at least one document")
    stride = layout.stride
    encode = binary_encoder(tokenizer_path, end_id, layout.dtype)

    def split_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make_sequence_batch(
            stream_id: int, first_index: int, ids: bytes
        ) -> pa.RecordBatch:
            parts = [
                ids[start : start + stride] for start in range(0, len(ids), stride)
            ]
            indices = first_index + np.arange(len(parts))
            return pa.record_batch(
                [np.full(len(parts), stream_id), indices, parts],
                ["stream", "number", "ids"],
            )

        text_chunks = (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], TOKENIZER_CHUNK_BYTES)
        )
        encoded = (
            pa.record_batch({"stream": chunk["stream"], "ids": encode(chunk["text"])})
            for chunk in text_chunks
        )
        for stream_id, rows in groupby(_rows(encoded), itemgetter("stream")):
            buffer, n_emitted = bytearray(), 0
            for row in rows:
                buffer += row["ids"]
                if (n_complete := len(buffer) // stride) >= 256:
                    yield make_sequence_batch(
                        stream_id, n_emitted, bytes(buffer[: n_complete * stride])
                    )
                    buffer = buffer[n_complete * stride :]
                    n_emitted = n_emitted + n_complete
            if buffer:
                yield make_sequence_batch(stream_id, n_emitted, bytes(buffer))

    n_docs = docs.count()
    stream_id = pmod("draw", lit(max(-(-n_docs // docs_per_stream), 1)))
    assigned_docs = _with_shuffle_hash(docs, n_docs, docs_per_stream).select(
        stream_id.alias("stream"), "draw", "text"
    )
    sorted_docs = assigned_docs.repartition("stream").sortWithinPartitions(
        "stream", "draw", "text"
    )
    texts = sorted_docs.select("stream", make_valid_utf8("text").alias("text"))
    sequences = stored(
        texts.mapInArrow(split_streams, "stream bigint, number bigint, ids binary")
    )
    stream_ends = with_running_aggregates(
        sequences.groupBy("stream").count(), [], ["stream"], sums={"end": "count"}
    )
    sequence_id = col("end") - col("count") + col("number")
    return sequences.join(broadcast_if_small(stream_ends), "stream").select(
        sequence_id.alias("sequence_id"), "ids"
    )


def _validate_and_count(sequences: DataFrame, layout: ShardLayout) -> int:
    n_bytes = octet_length("ids")
    has_valid_length = (n_bytes <= layout.stride) & (n_bytes % layout.id_bytes == 0)
    n_rows, n_distinct_ids, n_valid, min_id, max_id = sequences.agg(
        F.count("*"),
        count_distinct("sequence_id"),
        count_if(has_valid_length),
        F.min("sequence_id"),
        F.max("sequence_id"),
    ).first()
    if n_rows and (n_distinct_ids, n_valid, min_id, max_id) != (
        n_rows,
        n_rows,
        0,
        n_rows - 1,
    ):
        raise InvalidDataError(
            f"sequences must be numbered from 0, each once, and hold at most {layout.window} ids"
        )
    return n_rows


def write_shards(
    sequences: DataFrame, shard_dir: str, layout: ShardLayout, waves: int = 3
) -> DataFrame:
    """Write sequences in the shuffled order determined by `layout.key`, and return an index of their locations.

    `sequences` has a zero-based `sequence_id` and at most `layout.window` `ids` in the layout's dtype;
    nulls, gaps and duplicate sequence ids are errors, and other columns are ignored. It is read several
    times, so it should be materialized. An empty table produces a manifest and no shards. A completed
    directory is never overwritten.

    Each slot is computed from the sequence id alone, so no ranking or sampling is needed. Each range
    of slots is one partition and one file. The shards are written in several `waves`, so executor
    disks hold only one wave's shuffle data at a time. A retried task writes identical bytes.
    """
    require(waves >= 1, "there must be at least one wave")
    # Resolve a path without a scheme against the cluster's default file system, not each executor's local disk.
    shard_dir = qualify_path(sequences.sparkSession, shard_dir)
    if _ShardDirectory(shard_dir).has(_MANIFEST):
        raise AlreadyPublishedError(f"{shard_dir} already holds complete shards")
    n_sequences = _validate_and_count(sequences, layout)

    @arrow_udf("bigint")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            feistel_permute(sequence_ids.to_numpy(), n_sequences, layout.key)
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pad_and_index(
            rows: Iterable[dict], index_rows: list[dict]
        ) -> Iterator[bytes]:
            for row in rows:
                yield layout.padded(row.pop("ids"))
                index_rows.append(row)

        for shard, rows in groupby(_rows(batches), itemgetter("shard")):
            _ShardDirectory(shard_dir).write(
                _shard_name(shard), pad_and_index(rows, index_rows := [])
            )
            yield pa.RecordBatch.from_pylist(index_rows)

    with_slots = sequences.select(
        "sequence_id",
        compute_slots.asNondeterministic()("sequence_id").alias("slot"),
        "ids",
    )
    with_locations = with_slots.selectExpr(
        "CAST(sequence_id AS bigint)",
        "slot",
        f"slot div {layout.shard_size} AS shard",
        f"slot % {layout.shard_size} * {layout.stride} AS byte_offset",
        f"octet_length(ids) div {layout.id_bytes} AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "ids",
    )
    n_shards = -(-n_sequences // layout.shard_size)
    shards_per_wave = max(-(-n_shards // waves), 1)
    index_dfs = [empty_frame(sequences.sparkSession, INDEX_SCHEMA)]
    for first_shard in range(0, n_shards, shards_per_wave):
        wave = with_locations.filter(
            col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        partitioned = wave.repartitionById(
            shards_per_wave, (col("shard") - first_shard).cast("int")
        ).sortWithinPartitions("slot")
        index_dfs.append(stored(partitioned.mapInArrow(write_files, INDEX_SCHEMA)))
    _ShardDirectory(shard_dir).write(
        _MANIFEST,
        [json.dumps({"sequences": n_sequences, "layout": asdict(layout)}).encode()],
    )
    return union_all(index_dfs)


def read_shards(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order, starting at `first_slot`. No Spark session is required."""
    require(first_slot >= 0, "slots are counted from 0")
    directory = _ShardDirectory(shard_dir)
    if not directory.has(_MANIFEST):
        raise MissingDataError(f"there are no complete shards in {shard_dir}")
    with directory.open(_MANIFEST) as stream:
        manifest = json.loads(stream.read())
    layout = ShardLayout(**manifest["layout"])
    slot = first_slot
    while slot < manifest["sequences"]:
        shard, index_in_shard = divmod(slot, layout.shard_size)
        end_slot = min((shard + 1) * layout.shard_size, manifest["sequences"])
        with directory.open(_shard_name(shard)) as stream:
            stream.seek(index_in_shard * layout.stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    stream.read(layout.stride), layout.dtype, layout.window
                )
        slot = end_slot
