"""Arrow batches inside tasks: cutting them to a bounded size, and viewing them as numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from holdfast.llm.ragged import Ragged, lengths_to_offsets, run_start_mask

# Kernels need some tens of bytes per byte of text, so they see this much text at a time.
CHUNK_BYTES = 1 << 20


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """The bytes of strings or binaries; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(sequences: Ragged) -> pa.Array:
    """Each sequence as the bytes of its values."""
    values = np.ascontiguousarray(sequences.values)
    buffers = [
        None,
        pa.py_buffer(sequences.bounds * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(sequences.bounds) - 1, buffers
    ).cast(pa.binary())


def records(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def group_items_by_row(items: pa.Array, rows: np.ndarray, size: int) -> pa.ListArray:
    """`size` lists of `items`, given the ascending number of the list that each belongs to."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(size + 1)).astype(np.int32), items
    )


def flatten_record_lists(lists: pa.Array, *fields: str) -> list[np.ndarray]:
    """For lists of records: the number of each record's list, then its `fields`."""
    items = lists.flatten()
    return [
        pc.list_parent_indices(lists).to_numpy(),
        *(items.field(name).to_numpy() for name in fields),
    ]


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunks(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive rows of about `size` bytes. A text is never cut."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(_byte_lengths(texts))[:-1] // size)
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by `key`, cut only where it changes, into batches of about `size` bytes of text."""
    held, held_bytes = [], 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = lengths_to_offsets(_byte_lengths(batch["text"]))
        starts_group = run_start_mask(keys)
        starts_group[0] = bool(held) and held[-1][key][-1].as_py() != keys[0]
        cuts, taken = np.flatnonzero(starts_group), 0
        while len(cuts := cuts[offsets[cuts] - offsets[taken] + held_bytes >= size]):
            yield pa.concat_batches([*held, batch[taken : cuts[0]]])
            held, held_bytes, taken = [], 0, cuts[0]
        held.append(batch[taken:])
        held_bytes += offsets[-1] - offsets[taken]
    if held:
        yield pa.concat_batches(held)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function from `compute`, which takes Arrow arrays, texts first, and returns one."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def in_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in chunks(columns[0], chunk_bytes):
                yield compute(*(column[rows] for column in columns)).cast(arrow_type)

    in_chunks.__name__ = compute.__name__
    # Marked like this, it is not run a second time for a filter on its result.
    return arrow_udf(in_chunks, spark_type).asNondeterministic()


def map_text_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    together: str | None = None,
    order: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn bounded batches of rows with a `text` into any number of rows, which `compute` returns as columns.

    Rows that agree in the bigint column `together` are first shuffled into the same batch, in
    `order`; the caller must have bounded such groups.
    """
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if together:
            parts = rebatch_by_key(batches, together, chunk_bytes)
        else:
            parts = (
                batch[rows]
                for batch in batches
                for rows in chunks(batch["text"], chunk_bytes)
            )
        for part in parts:
            yield pa.record_batch(dict(compute(part))).select(arrow_schema.names).cast(
                arrow_schema
            )

    in_chunks.__name__ = compute.__name__
    arranged = (
        df.repartition(together).sortWithinPartitions(together, *order)
        if together
        else df
    )
    return arranged.mapInArrow(in_chunks, spark_schema)
