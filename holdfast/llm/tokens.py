"""Count tokens and encode whole texts as token ids.

The tokenizer file is read once on the driver, and its lookup tables are serialized with the tasks.
Both operators work row by row without a shuffle. Null text is treated as empty, invalid UTF-8 is
replaced with U+FFFD, and special token strings in a text are encoded as those tokens. Duplicate rows
are preserved, empty input produces empty output, and other columns are kept unless a new column has
the same name.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from holdfast.llm.batches import to_binary_array, make_text_udf
from holdfast.llm.bpe import BytePairEncoder
from holdfast.llm.frames import require
from holdfast.llm.ragged import Ragged

# The numpy dtypes for token ids, which are stored as little-endian unsigned 16- or 32-bit integers.
IDS_16, IDS_32 = "<u2", "<u4"

# Larger than for other kernels, because bigger chunks have a higher share of repeated words.
TOKENIZER_CHUNK_BYTES = 2 << 20


def load_encoder(
    tokenizer_path: str, end_id: int | None, dtype: str
) -> BytePairEncoder:
    """Load the tokenizer and validate that its token ids and `end_id` fit in `dtype`."""
    encoder = BytePairEncoder(tokenizer_path)
    max_id = np.iinfo(dtype).max
    require(
        encoder.vocabulary_size - 1 <= max_id and 0 <= (end_id or 0) <= max_id,
        f"the ids do not fit {dtype}",
    )
    return encoder


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the number of tokens in `text` after all BPE merges."""
    count = BytePairEncoder(tokenizer_path).count

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(count(texts))

    count_udf = make_text_udf(count_batch, "bigint", TOKENIZER_CHUNK_BYTES)
    return docs.withColumn("n_tokens", count_udf(make_valid_utf8("text")))


def binary_encoder(
    tokenizer_path: str, end_id: int | None, dtype: str
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes texts as binary token ids, as in `encode_tokens`."""
    encode = load_encoder(tokenizer_path, end_id, dtype).encode

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = encode(texts, end_id)
        return to_binary_array(Ragged(ids.values.astype(dtype), ids.bounds))

    return encode_batch


def encode_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None, dtype: str = IDS_32
) -> DataFrame:
    """Add the binary column `ids`: the token ids of `text`, followed by `end_id` if given, stored as `dtype`."""
    encode_udf = make_text_udf(
        binary_encoder(tokenizer_path, end_id, dtype), "binary", TOKENIZER_CHUNK_BYTES
    )
    return docs.withColumn("ids", encode_udf(make_valid_utf8("text")))
