"""Test the quality classifier on synthetic clean and corrupted texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import frame, prose, random_words
from whalewake.llm import quality
from whalewake.llm.quality import (
    QualityModel,
    TrainingSettings,
    fit_quality_model,
    score_quality,
)
from whalewake.operators import joins

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def junk(draw: random.Random, count: int) -> str:
    words = random_words(draw, count)
    all_caps = "!! ".join(words).upper()
    pipe_delimited = " | ".join(words)
    return draw.choice(
        [all_caps, pipe_delimited, " ".join(w for w in words[::9] for _ in range(9))]
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus in which every fourth document is low quality."""
    rng = random.Random(0)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(15, 200)) for n in range(600)]
    return frame(spark, DOCS, enumerate(texts))


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_rows = [(None, 1), (1, None), (2, 7), (3, 1), (10**6, 0)]
    return frame(
        spark, LABELS, [(n, int(n % 4 > 0)) for n in range(300)] + edge_case_rows
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality_model(docs, labels)


def test_classifies_held_out_documents(docs, model):
    held_out_df = docs.filter("doc_id >= 300")
    scored_rows = score_quality(held_out_df, model).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored_rows]) >= 0.99
    )
    filtered_rows = quality.filter_by_quality(held_out_df, model).collect()
    assert filtered_rows == [row[:2] for row in scored_rows if row.score >= 0.3]


def test_fit_ignores_row_order_and_ratios_use_all_labels(docs, labels, model):
    shuffled_model = fit_quality_model(docs.repartition(3), labels)
    assert np.array_equal(shuffled_model.weights, model.weights)
    sampled_model = fit_quality_model(
        docs, labels, training=TrainingSettings(max_texts=10)
    )
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert np.count_nonzero(sampled_model.weights) < np.count_nonzero(model.weights)


def test_ratios_count_all_labels_when_holdout_is_disabled(docs, labels):
    features = quality.ngram_features(docs.toArrow()["text"].combine_chunks()[:300])
    neg_counts = np.bincount(
        np.concatenate(features[::4]), minlength=quality.N_FEATURES
    )
    pos_counts = (
        np.bincount(np.concatenate(features), minlength=quality.N_FEATURES) - neg_counts
    )
    model = fit_quality_model(docs, labels, training=TrainingSettings(max_held_back=0))
    assert np.array_equal(
        model.ratios,
        quality.log_count_ratios(pos_counts, neg_counts, TrainingSettings.smoothing),
    )


def test_model_is_unchanged_when_labels_exceed_broadcast_limit(
    docs, labels, model, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 50)
    assert np.array_equal(fit_quality_model(docs, labels).weights, model.weights)


def test_reloaded_model_scores_edge_case_texts(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    reloaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        prose(rng, 300_000),
        prose(rng, 20) + " " + junk(rng, 300_000),
    ]
    input_df = frame(
        spark, f"{DOCS}, score string", [(None, text, "clash") for text in texts]
    )
    scored_rows = score_quality(input_df, reloaded_model).collect()
    null_score, empty_score, blank_score, long_score, junk_score = (
        row.score for row in scored_rows
    )
    assert (
        null_score == empty_score == blank_score == model.scores([np.empty(0, int)])[0]
    )
    assert 0 <= junk_score < 0.3 < long_score <= 1


@pytest.mark.parametrize(("marks", "expected"), [([], 1), ([1] * 9, 1), ([0] * 9, 0)])
def test_fit_handles_empty_or_single_class_labels(spark, docs, marks, expected):
    model = fit_quality_model(docs, frame(spark, LABELS, enumerate(marks)))
    assert score_quality(docs, model).select("predicted").distinct().collect() == [
        (expected,)
    ]


def test_ngram_features_are_binary_and_independent_of_batching():
    texts = ["a b a b a", "a", "", "a a", "a b a b a b a"]
    batched = quality.ngram_features(pa.array(texts))
    unbatched = [quality.ngram_features(pa.array([text]))[0] for text in texts]
    assert [indices.tolist() for indices in batched] == [
        indices.tolist() for indices in unbatched
    ]
    assert list(map(len, batched)) == [7, 2, 0, 5, 7]


def test_log_count_ratios_match_hand_computed_values():
    ratios = quality.log_count_ratios(
        np.array([6, 2, 0]), np.array([0, 2, 0]), smoothing=2
    )
    assert np.exp(ratios) == pytest.approx([10 / 2, (8 / 3 + 2) / 10, 1])


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(60, 3))
    targets = np.sign(samples @ [1, -2, 0.5] + 0.4 + rng.normal(size=60))
    settings = TrainingSettings(cost=0.5, max_epochs=5_000, tolerance=1e-8)
    rows = [(np.arange(3), sample) for sample in samples]
    fitted_params = np.append(
        *quality.dual_coordinate_descent(rows, targets, 3, settings)
    )

    def objective(params):
        losses = np.maximum(1 - targets * (samples @ params[:3] + params[3]), 0)
        return params @ params / 2 + 0.5 * losses.sum()

    perturbed_params = fitted_params + 0.01 * rng.normal(size=(2_000, 4))
    assert objective(fitted_params) <= min(map(objective, perturbed_params))
