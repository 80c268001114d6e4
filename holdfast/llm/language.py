"""Language identification with a byte-level CNN trained on the corpus's own labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from holdfast.llm.batches import make_text_udf, records, to_ragged_bytes
from holdfast.llm.byte_network import ByteNetwork
from holdfast.llm.frames import require, with_struct_fields

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Model hyperparameters and size limits for the training sample.

    The sample takes one excerpt of `excerpt_bytes` from each of up to `texts_per_language` texts per
    language. It is capped at `sample_texts` in total, balanced across languages (40 MB by default).
    """

    texts_per_language: int = 1000
    sample_texts: int = 20_000
    excerpt_bytes: int = 2048
    window: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch: int = 64
    seed: int = 0

    def __post_init__(self):
        require(
            all(1 <= width <= self.window for width in self.widths),
            "every filter must fit the window",
        )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_excerpts(docs: DataFrame, settings: LanguageTrainingConfig) -> pa.Table:
    """Sample excerpts by text hash, so the result does not depend on ids or partitioning."""
    text_hash = xxhash64("text", lit(settings.seed))
    start = (
        pmod(
            text_hash,
            greatest(octet_length("text") - settings.excerpt_bytes + 1, lit(1)),
        )
        + 1
    )
    excerpt = substring(
        col("text").cast("binary"), start.cast("int"), lit(settings.excerpt_bytes)
    )
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    candidates = labelled.select(
        "lang", text_hash.alias("draw"), excerpt.alias("excerpt")
    )
    # Bucket each language by hash and keep the minimum hash per bucket. Duplicates count once, a large
    # language is spread over many tasks, and only the selected excerpts are shuffled.
    bucket = pmod("draw", lit(settings.texts_per_language))
    bucket_minima = candidates.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    ranked = bucket_minima.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sampled_keys = ranked.orderBy("rank", "lang").limit(settings.sample_texts)
    sample = candidates.join(
        broadcast(sampled_keys), ["lang", "draw"], "left_semi"
    ).distinct()
    return sample.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def train_language_model(
    docs: DataFrame, settings: LanguageTrainingConfig = LanguageTrainingConfig()
) -> ByteNetwork:
    """Train a model to predict `lang` from `text`. Skips rows with no label or no letters; reads no other columns."""
    sample = _sample_excerpts(docs, settings)
    labels, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    model = ByteNetwork.untrained(
        labels, settings.window, settings.widths, settings.filters_per_width, rng
    )
    if len(labels) > 1:
        model.train(
            to_ragged_bytes(sample["excerpt"].combine_chunks()),
            class_ids,
            settings.steps,
            settings.batch,
            rng,
        )
    return model


def identify_language(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add `lang_pred`, the most likely language over all windows of `text`, and its probability as `score`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no labels. Ties go to the first language by name. Duplicate rows are preserved and empty input
    gives empty output. Existing columns are kept unless an output column has the same name.
    Does not shuffle.
    """
    labels = pa.array([*model.labels, UNDETERMINED], pa.string())

    def predict_languages(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_classifiable = has_letter.to_numpy(zero_copy_only=False)
        scores = np.zeros((len(texts), len(labels)))
        if model.labels:
            scores[:, :-1] = model.probabilities(to_ragged_bytes(texts))
        class_ids = np.where(is_classifiable, scores.argmax(axis=1), len(model.labels))
        return records(
            lang_pred=labels.take(class_ids),
            score=scores[np.arange(len(class_ids)), class_ids],
        )

    predict_udf = make_text_udf(predict_languages, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf("text", _has_letter()))
