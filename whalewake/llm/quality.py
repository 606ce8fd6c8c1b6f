"""A text quality classifier: a support vector machine over naive Bayes features.

Each hashed n-gram in a text is scaled by its log-count ratio, the log of how much more likely it
is in good texts than in bad ones (Wang and Manning, "Baselines and bigrams", ACL 2012). A linear
model with hinge loss is fitted to these features by dual coordinate descent (Hsieh et al., ICML
2008), and a sigmoid converts its margin to a probability (Platt, 1999).

The SVM and the sigmoid are fitted on a bounded sample. Spark computes the ratios over all labelled
texts except a holdout of a few thousand, because calibration needs margins from unseen texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.llm.texts import (
    EncodedWords,
    list_array,
    ngram_hashes,
    text_or_empty,
    use_small_batches,
)
from whalewake.operators.joins import join_lookup, bloom_prefilter
from whalewake.runtime import CountedFrame

QUALITY_THRESHOLD = 0.3

# Word shapes use separate hash slots, so the many words of a long text cannot collide with them.
_WORD_SLOTS = 1 << 18
_SHAPE_SLOTS = 1 << 16
N_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS

# One in this many labelled texts is held out of the counts and the SVM fit, for calibration.
_CALIBRATION_STRIDE = 5
# Calibration prior: a text on the margin is classified correctly 95% of the time.
_PRIOR_SLOPE = 3.0


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters: ``cost`` weights the hinge loss; ``smoothing`` is a feature pseudocount.

    The SVM and calibration sample is selected by a hash of the id. It has at most ``max_texts``
    texts, and fewer if their total n-gram count would exceed roughly ``max_ngrams``. At most
    ``max_held_back`` labelled texts are held out of the counts for calibration.
    """

    cost: float = 1.0
    smoothing: float = 2.0
    max_texts: int = 20_000
    max_ngrams: int = 10_000_000
    max_held_back: int = 4_000
    max_epochs: int = 50
    tolerance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A ratio and a weight for each of the ``N_FEATURES`` hash slots, plus Platt scaling terms."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = _PRIOR_SLOPE
    intercept: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = {name: [value] for name, value in vars(self).items()}
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        ratios, weights, *scalars = spark.read.parquet(path).first()
        return cls(np.array(ratios), np.array(weights), *scalars)

    def margins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        products = [
            self.weights[slots] @ _normalised_ratios(slots, self.ratios)
            for slots in features
        ]
        return np.array(products, float) + self.bias

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    training: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Train on the texts that ``labels`` marks as 1 (good) or 0 (bad); other labels are ignored.

    A document with both labels is bad, null text is treated as empty, and duplicate documents are
    all counted. The model is independent of row order. With no labelled text, every score is 0.5.
    """
    use_small_batches(docs.sparkSession)
    sample_hash = F.xxhash64("id", F.lit(training.seed))
    doc_labels = CountedFrame.of(
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .filter("label in (0, 1)")
        .groupBy("id")
        .agg((F.min("label") == 1).alias("good"))
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    # Most of a corpus is unlabelled, so prefilter it to reduce the shuffle.
    candidates = bloom_prefilter(texts, doc_labels, "id")
    matched_labels = CountedFrame.of(
        join_lookup(candidates.select("id"), doc_labels, "id", "inner").distinct()
    )
    holdout_ids = CountedFrame.of(
        matched_labels.frame.filter(
            F.pmod(sample_hash, F.lit(_CALIBRATION_STRIDE)) == 0
        )
        .orderBy(sample_hash, "id")
        .limit(training.max_held_back)
        .select("id", F.lit(True).alias("calibrates"))
    )
    labelled = join_lookup(candidates, matched_labels, "id", "inner")
    good_counts, bad_counts, n_texts = _class_counts(
        join_lookup(labelled, holdout_ids, "id", "left_anti")
    )
    ratios = log_count_ratios(good_counts, bad_counts, training.smoothing)

    @F.arrow_udf("array<int>")
    def extract_features(batch: pa.Array) -> pa.Array:
        return list_array(ngram_features(batch), np.int32)

    ngrams_per_text = (good_counts.sum() + bad_counts.sum() + 1) / (n_texts + 1)
    sample_size = min(
        training.max_texts, math.ceil(training.max_ngrams / ngrams_per_text)
    )
    sampled_labels = matched_labels.frame.orderBy(sample_hash, "id").limit(sample_size)
    splits = CountedFrame.of(
        join_lookup(sampled_labels, holdout_ids, "id").fillna({"calibrates": False})
    )
    sample = (
        join_lookup(texts, splits, "id", "inner")
        .withColumn("features", extract_features("text"))
        .groupBy("id", "good", "calibrates")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    id_order = pc.sort_indices(sample["id"]).to_numpy()

    def get_split(is_holdout: bool) -> tuple[list[np.ndarray], np.ndarray]:
        indices = id_order[sample["calibrates"].to_numpy()[id_order] == is_holdout]
        features = [
            sample["features"][row].values.to_numpy() for row in indices.tolist()
        ]
        return features, sample["good"].to_numpy()[indices]

    (x_train, y_train), (x_holdout, y_holdout) = get_split(False), get_split(True)
    rows = [
        (slots, _normalised_ratios(slots, ratios).astype(np.float32))
        for slots in x_train
    ]
    weights, bias = dual_coordinate_descent(
        rows, 2.0 * y_train - 1, N_FEATURES, training
    )
    model = QualityModel(ratios, weights, bias)
    slope, intercept = _calibrate(model.margins(x_holdout), y_holdout)
    return replace(model, slope=slope, intercept=intercept)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, and ``predicted``, 1 or 0.

    Scores at or above ``threshold`` are predicted good. A null or empty text has no n-grams, so it
    is scored from the bias alone. The model has a fixed size of 5 MB, and no shuffle is needed.
    """
    scored = docs.withColumn("score", _score(docs.sparkSession, model, text_col))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be good, without adding columns."""
    return docs.filter(_score(docs.sparkSession, model, text_col) >= threshold)


def ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct hash slots of each text's word 1- and 2-grams and shape 1- to 3-grams.

    A word's shape encodes the character classes at its ends and whether it repeats the prior word.
    """
    words = EncodedWords.of(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    is_repeat = np.zeros(len(text_indices), np.uint64)
    is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    shapes = _word_shapes(words.vocabulary)[words.codes] * 2 + is_repeat
    feature_groups = (
        (words.hashes(ignore_case=False), (1, 2), 0, _WORD_SLOTS),
        (shapes, (1, 2, 3), _WORD_SLOTS, _SHAPE_SLOTS),
    )
    key_chunks = []
    for tokens, ngram_sizes, first_slot, n_slots in feature_groups:
        for n in ngram_sizes:
            slots = (ngram_hashes(tokens, n) % n_slots).astype(np.int64) + first_slot
            ngram_rows = text_indices[: len(slots)]
            key_chunks.append(
                (ngram_rows * N_FEATURES + slots)[ngram_rows == text_indices[n - 1 :]]
            )
    keys = np.sort(pa.chunked_array(key_chunks).unique().to_numpy())
    ends = np.searchsorted(keys, np.arange(1, len(texts) + 1) * N_FEATURES)
    return np.split(keys % N_FEATURES, ends)[:-1]


def log_count_ratios(
    good_counts: np.ndarray, bad_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good versus bad texts.

    The pseudocounts are split in proportion to the classes, so an unseen feature has ratio 0.
    """
    good_fraction = (good_counts.sum() + 1) / (good_counts.sum() + bad_counts.sum() + 2)
    return np.log(
        (good_counts / good_fraction + smoothing)
        / (bad_counts / (1 - good_fraction) + smoothing)
    )


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    training: TrainingSettings,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * sum(hinge losses)``.

    Each row is a sparse vector of distinct feature indices and their values, labelled 1 or -1. Each
    step optimises one row's dual variable within ``[0, cost]`` and updates the weights to match.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(training.seed)
    for _ in range(training.max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(rows)):
            features, values = rows[row]
            gradient = labels[row] * (weights[features] @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), training.cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * labels[row] * values
                bias += step * labels[row]
                max_step = max(max_step, abs(step) * hessian_diag[row])
        if max_step < training.tolerance:
            break
    return weights, float(bias)


def _score(spark: SparkSession, model: QualityModel, text_col: str) -> Column:
    use_small_batches(spark)

    @F.arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.scores(ngram_features(batch)))

    return score_batch(text_or_empty(text_col))


def _class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each feature's document frequency in good and in bad texts, and the text count."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last slot counts the texts.
        counts = np.zeros((2, N_FEATURES + 1), np.int64)
        for batch in batches:
            features = ngram_features(batch["text"])
            labels = batch["good"].to_pylist()
            for text_slots, is_good in zip(features, labels, strict=True):
                counts[int(is_good), text_slots] += 1
                counts[int(is_good), -1] += 1
        nonzero_slots = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_slots, *counts[:, nonzero_slots]], names=["slot", "bad", "good"]
        )

    totals = (
        labelled.select("text", "good")
        .mapInArrow(count_features, "slot long, bad long, good long")
        .groupBy("slot")
        .sum("good", "bad")
        .toArrow()
    )
    slots, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, N_FEATURES + 1), np.int64)
    counts[:, slots] = sums
    return counts[0, :-1], counts[1, :-1], int(counts[:, -1].sum())


def _calibrate(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept by logistic regression with a Gaussian prior."""
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    coefs = prior = np.array([_PRIOR_SLOPE, 0.0])
    # Use an upper bound on the Hessian so that Newton's method never overshoots.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    for _ in range(1_000):
        coefs = coefs - inv_hessian @ (
            design.T @ (_sigmoid(design @ coefs) - is_good) + coefs - prior
        )
    return float(coefs[0]), float(coefs[1])


def _normalised_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """L2-normalise a text's ratios so that its margin does not grow with its length."""
    values = ratios[features]
    return values / (math.sqrt(values @ values) or 1)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's first byte and last two bytes, mapping letters and digits to classes."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    _, offsets_buffer, data_buffer = vocabulary.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(vocabulary) + 1)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1
    positions = np.stack(
        [first_pos, np.maximum(last_pos - 1, first_pos), last_pos], axis=1
    )
    byte_weights = np.array([1 << 16, 1 << 8, 1], np.uint64)
    return char_classes[np.frombuffer(data_buffer, np.uint8)[positions]] @ byte_weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
