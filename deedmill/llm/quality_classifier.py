"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratios between
good and bad texts. A linear model with hinge loss is fitted by dual coordinate descent, and its
margins are calibrated to probabilities using cross-validation.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, xxhash64

from deedmill.functions.batches import list_offsets
from deedmill.llm.arrays import to_list_array, distinct, mix64, top_bits
from deedmill.llm.counters import count_cells
from deedmill.llm.documents import Columns, compute_text_features, slice_text_batches
from deedmill.llm.optimizer import sigmoid
from deedmill.llm.words import Words
from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.workspace import scratch_tables

FEATURE_BITS = 20
MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 32 << 20

_NUM_FEATURES = 1 << FEATURE_BITS
_SMOOTHING = 10
_FOLDS = 4
_MAX_EPOCHS = 12
_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear model over scaled binary features. After calibration, its margins are log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> np.ndarray:
        scaled = self.ratios[features]
        norms = _vector_norm(np.bincount(rows, scaled * scaled, num_rows))
        return (
            np.bincount(rows, scaled * self.weights[features], num_rows) / norms
            + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Texts with no words score the same."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            margins = [
                self.margins(*ngram_features(b["text"]), len(b)) for b in batches
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference.
        return quality.asNondeterministic()(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 4.0,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityModel:
    """Train on the documents that have a `label` of 0 (bad) or 1 (good) in `labels`.

    Log-count ratios use all labelled documents. The SVM is fitted on a deterministic sample of at
    most `max_examples` distinct texts and `max_example_bytes` in total. Null ids and other label
    values are ignored, duplicate labels count once, and conflicting labels both count. With no
    labels every score is 0.5, and with a single class scores are close to that class.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .select("doc_id", col("label").cast("int"))
        .distinct()
    )

    def get_cell_indices(batch: pa.RecordBatch) -> np.ndarray:
        rows, features = ngram_features(batch["text"])
        return batch["label"].to_numpy()[rows] * _NUM_FEATURES + features

    with scratch_tables(docs.sparkSession) as store:
        texts = docs.select("doc_id", "text")
        labelled = broadcast_or_salted_join(
            texts, store(valid_labels), ["doc_id"], "inner", spread_by="text"
        )
        labelled = store(labelled.select("label", "text"))
        counts = count_cells(labelled, get_cell_indices, 2 * _NUM_FEATURES).reshape(
            2, _NUM_FEATURES
        )
        examples, classes = _sample_examples(labelled, max_examples, max_example_bytes)

    margins = np.zeros(len(examples))
    for fold in range(_FOLDS):
        train_idx = [i for i in range(len(examples)) if i % _FOLDS != fold]
        held_out_idx = range(fold, len(examples), _FOLDS)
        train_counts = counts.copy()
        for i in held_out_idx:
            train_counts[classes[i], examples[i]] -= 1
        model = fit_svm(
            [examples[i] for i in train_idx], classes[train_idx], train_counts, cost
        )
        for i in held_out_idx:
            margins[i] = model.margins(np.zeros_like(examples[i]), examples[i], 1)[0]
    slope, intercept = _fit_platt_scaling(margins, classes)
    model = fit_svm(examples, classes, counts, cost)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row and feature indices for each text's distinct n-grams.

    Features are word unigrams and bigrams, plus two kinds that generalize to unseen words: a word's
    two-byte suffix, and its length combined with which of the next three words repeat the previous.
    """
    words = Words(texts)
    lengths = words.ends - words.starts
    suffixes = (
        np.where(lengths > 1, words.data[words.ends - 2], 0).astype(np.int64) << 8
    )
    suffixes |= words.data[words.ends - 1]
    bigrams = words.window_starts(2)
    repeats = np.zeros(len(words) + 2, dtype=np.int64)
    repeats[bigrams] = words.hashes[bigrams] == words.hashes[bigrams + 1]
    fourgrams = words.window_starts(4)
    shapes = (
        lengths.clip(max=32) << 16
        | repeats[:-2] << 2
        | repeats[1:-1] << 1
        | repeats[2:]
    )[fourgrams]
    form_hashes = mix64(np.concatenate([suffixes, shapes]).view(np.uint64))
    hashes = np.concatenate([words.hashes, words.gram_hashes(2)[bigrams], form_hashes])
    rows = np.concatenate(
        [words.owners, words.owners[bigrams], words.owners, words.owners[fourgrams]]
    )
    packed_indices = distinct(rows << FEATURE_BITS | top_bits(hashes, FEATURE_BITS))
    return packed_indices >> FEATURE_BITS, packed_indices & (_NUM_FEATURES - 1)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of class 1 to class 0, or zero if unseen."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + _SMOOTHING / totals.sum()
    return np.log(positive_freq / negative_freq).astype(np.float32)


def fit_svm(
    examples: list[np.ndarray], classes: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    """Minimize `|w|^2 / 2 + cost * hinge losses` by dual coordinate descent."""
    ratios = log_count_ratios(counts)
    vectors = [ratios[features] for features in examples]
    for vector in vectors:
        vector /= _vector_norm(vector @ vector)
    signs = (2.0 * classes - 1).tolist()
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            features, vector = examples[i], vectors[i]
            grad = signs[i] * (float(weights.take(features) @ vector) + bias) - 1
            dual = min(max(duals[i] - grad / (float(vector @ vector) + 1), 0), cost)
            if delta := (dual - duals[i]) * signs[i]:
                weights[features] += delta * vector
                bias, duals[i], max_violation = (
                    bias + delta,
                    dual,
                    max(max_violation, abs(grad)),
                )
        if max_violation < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _vector_norm(sum_squares: np.ndarray) -> np.ndarray:
    """Return the smoothed L2 norm used to make margins comparable across text lengths."""
    return np.sqrt(sum_squares + 1)


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features and labels of the distinct examples with the smallest hashes."""
    hashed = labelled.select(
        "*",
        xxhash64("label", "text").alias("draw"),
        coalesce(octet_length("text"), lit(0)).alias("bytes"),
    ).filter(col("bytes") <= max_bytes)
    candidates = (
        hashed.select("draw", "bytes")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .collect()
    )
    sample_size = sum(
        total <= max_bytes for total in accumulate(row.bytes for row in candidates)
    )
    if not sample_size:
        return [], np.empty(0, dtype=int)

    def extract_features(texts: pa.Array) -> Columns:
        rows, features = ngram_features(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return {"features": to_list_array(features.astype(np.int32), offsets)}

    sampled = hashed.filter(
        col("draw") <= candidates[sample_size - 1].draw
    ).dropDuplicates(["draw"])
    table = compute_text_features(
        sampled, extract_features, "features array<int>"
    ).toArrow()
    examples = [
        features
        for chunk in table["features"].chunks
        for features in np.split(chunk.flatten().to_numpy(), list_offsets(chunk)[1:])[
            :-1
        ]
    ]
    order = np.argsort(table["draw"].to_numpy())
    return [examples[i] for i in order], table["label"].to_numpy()[order]


def _fit_platt_scaling(margins: np.ndarray, classes: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Newton's method."""
    n_pos = classes.sum()
    targets = np.where(
        classes == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(classes) - n_pos + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    coefs = np.zeros(2)
    # The prior keeps the fit close to the uncalibrated SVM when there are few examples.
    prior, strength = np.array([2.0, 0.0]), 0.5
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + strength * np.eye(2)
        step = np.linalg.solve(
            hessian, (probs - targets) @ inputs + strength * (coefs - prior)
        )
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
