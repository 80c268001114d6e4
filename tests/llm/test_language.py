from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from holdfast.llm.byte_network import ByteNetwork
from holdfast.llm.language import (
    LanguageTrainingConfig,
    identify_language,
    train_language_model,
)
from holdfast.llm.queries import language_predictions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample_column,
    with_conflicting_columns,
)
from tests.support import collect_rows

FAST_TRAINING = LanguageTrainingConfig(steps=60, window=32)
LABELLED = [
    ("the cat is with the others", "en"),
    ("die Katze schläft nicht", "de"),
    ("xyz", None),
    (None, "fr"),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(LABELLED, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = ByteNetwork.untrained("abc", 9, (2, 3), 4, rng)
    *filters, weights, bias = (
        param.astype(float) for param in initial_network.parameters
    )
    network = ByteNetwork(initial_network.labels, 9, filters, weights, bias)
    windows = rng.integers(6, size=(9, 5))
    classes = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(
            network.window_probabilities(windows)[np.arange(5), classes]
        ).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, classes), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_rows(language_predictions(spark, sample_dir), "doc_id")
    labels = dict(
        zip(
            *(
                sample_column(sample_dir, "documents", name)
                for name in ("doc_id", "lang")
            ),
            strict=True,
        )
    )
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_training_is_invariant_to_duplicates_and_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.union(labelled).repartition(5), FAST_TRAINING
    )
    assert retrained_model.labels == model.labels == ["de", "en"]
    assert all(map(np.array_equal, retrained_model.parameters, model.parameters))


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = "die Katze schläft nicht " * 2_000 + "the cat is with the others " * 40_000
    (row,) = identify_language(make_documents(spark, [text]), model).collect()
    assert row.lang_pred == "en" and 0.8 < row.score < 0.97


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)),
        "score",
        "_record",
    )
    rows = identify_language(docs_df, model).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row._record == "_record"
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )
    assert identify_language(docs_df.limit(0), model).collect() == []
    assert (
        identify_language(make_documents(spark, [None]), model).first().lang_pred
        == "und"
    )


@pytest.mark.parametrize(("known", "expected"), [([], ("und", 0)), (["de"], ("de", 1))])
def test_fewer_than_two_languages(spark, labelled, known, expected):
    model = train_language_model(
        labelled.filter(col("lang").isin(known)), FAST_TRAINING
    )
    assert (
        identify_language(make_documents(spark, ["words"]), model).first()[2:]
        == expected
    )
