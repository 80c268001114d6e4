"""Near-duplicate detection using connected components of a word-shingle similarity graph."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from holdfast.llm.batches import to_binary_array, map_text_batches, to_ragged_bytes
from holdfast.llm.chosen_path import SimilarityConfig, find_similar_set_components
from holdfast.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    salted_join,
    salt_bitmask,
    stored,
    unique_column_names,
)
from holdfast.llm.ragged import Ragged
from holdfast.llm.shingles import NUM_PERMUTATIONS, minhash_signatures, shingle_sets


def _compute_minhash_sketches(docs: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Compute the size, `digest` and MinHash signature (`tokens`) of each row's shingle set.

    Empty sets get a per-document digest so they are not grouped together.
    """
    width = settings.shingle_words
    seed = settings.seed

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(to_ragged_bytes(batch["text"]), width)
        return {
            **{name: batch[name] for name in ("doc_id", *DOCUMENT_KEY)},
            "n_shingles": sets.lengths,
            "digest": [
                xxhash.xxh3_128_digest(sets.values[start:end])
                for start, end in pairwise(sets.bounds.tolist())
            ],
            "tokens": to_binary_array(
                Ragged(
                    minhash_signatures(sets, seed).ravel(),
                    NUM_PERMUTATIONS * np.arange(len(sets.bounds)),
                )
            ),
        }

    schema = f"doc_id bigint, {DOCUMENT_KEY_SCHEMA}, n_shingles bigint, digest binary, tokens binary"
    fallback_digest = concat_ws(",", "doc_id", "text_hash").cast("binary")
    return map_text_batches(
        docs.select("doc_id", *document_key(), "text"), sketch_batch, schema
    ).withColumn(
        "digest", when(col("n_shingles") > 0, col("digest")).otherwise(fallback_digest)
    )


def _find_representatives(
    docs: DataFrame, sketches: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return each distinct shingle set with its `first` row and its component's first row as `leader`."""
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", *DOCUMENT_KEY)
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "tokens")]
    deduplicated = sketches.groupBy("digest").agg(
        F.min(sort_key).alias("first"), *sketch_aggs, salt_bitmask(*DOCUMENT_KEY)
    )
    sets = stored(deduplicated.withColumn("set_id", monotonically_increasing_id()))

    non_empty_sets = sets.filter("n_shingles > 0").select(
        "set_id", "n_shingles", "tokens", "first.id_hash", "first.text_hash"
    )
    components = find_similar_set_components(
        non_empty_sets, docs.select(*document_key(), "text"), settings
    )
    members = (
        sets.drop("tokens")
        .join(components, "set_id", "left")
        .withColumnRenamed("lanes", "row_lanes")
    )
    members = members.withColumn("component", coalesce("component", "set_id"))
    representatives = members.groupBy("component").agg(
        F.min("first").alias("leader"), salt_bitmask("set_id")
    )
    joined = salted_join(members, representatives, ["component"], ["set_id"])
    return joined.selectExpr("digest", "first", "leader", "row_lanes AS lanes")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum `doc_id` in the connected component, and `kept` flags rows with that id.

    Two documents match if the Jaccard similarity of their shingle sets is at least `min_percent`
    (inclusive). Identical sets are deduplicated before the search. Every match is verified on the
    full sets of 64-bit shingle fingerprints, so there are no false positives.

    Null texts and texts without words never match. Every row is treated as a document, so duplicate
    rows each get a result. Null ids sort last and are kept only if all ids in the component are
    null. Empty input gives empty output, and other columns are dropped.
    """
    sketches = stored(_compute_minhash_sketches(docs, settings))
    return salted_join(
        sketches,
        _find_representatives(docs, sketches, settings),
        ["digest"],
        DOCUMENT_KEY,
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving the input columns.

    Keeps the row with the minimum `doc_id`. Ties are broken by text hash, then by the remaining columns.
    """
    join_keys = unique_column_names(docs, *DOCUMENT_KEY)
    representatives = _find_representatives(
        docs, stored(_compute_minhash_sketches(docs, settings)), settings
    ).filter("first = leader")
    tiebreaker = expr("struct(* EXCEPT (text))").cast("string")
    deduplicated = docs.groupBy(*document_key(join_keys)).agg(
        min_by(struct("*"), tiebreaker).alias("row")
    )
    return deduplicated.join(
        representatives.select("leader.id_hash", "leader.text_hash").toDF(*join_keys),
        join_keys,
        "left_semi",
    ).select("row.*")
