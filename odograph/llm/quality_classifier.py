"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of hashed word unigrams, word bigrams and word-shape trigrams. Each binary
feature is scaled by its log-count ratio between positive and negative examples. A linear model with hinge loss
is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008), and Platt scaling on the
cross-validated margins calibrates them to probabilities (Platt, 1999).
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from odograph.llm.columns import with_struct_fields
from odograph.llm.sampling import count_by_label, collect_training_sample
from odograph.llm.tasks import (
    distinct_words,
    hash_words,
    apply_in_chunks,
    sorted_distinct,
    valid,
)

# N-grams are hashed into 2 ** FEATURE_BITS buckets, which caps the model size at 8 MB.
FEATURE_BITS = 20
FOLDS = 3

_MAX_EPOCHS = 30
_TOLERANCE = 0.05
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Word shapes collapse lower-case letters, upper-case letters, digits and non-ASCII bytes to one symbol per class.
_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"u" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` and ``weights`` per hashed n-gram, the ``bias``, and the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, ngrams: pa.ListArray) -> np.ndarray:
        """Return the margin for each n-gram list. Vectors are L2-normalised to remove the effect of text length."""
        features = ngrams.values.to_numpy()
        starts = ngrams.offsets.to_numpy()[:-1]
        scaled = self.ratios[features]
        norms = np.sqrt(np.add.reduceat(scaled * scaled, starts, dtype=float))
        dot_products = np.add.reduceat(
            scaled * self.weights[features], starts, dtype=float
        )
        return dot_products / np.maximum(norms, 1e-9) + self.bias

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _logistic(self.slope * self.margins(_gram_lists(texts)) + self.offset)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 16_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from ``text``, joined on ``doc_id``.

    Training uses a uniform sample of at most ``max_examples`` full texts, with at most ``max_features``
    n-grams in total. Labels other than 0 and 1 are ignored. Examples are deduplicated by id, and an id with
    conflicting labels is treated as negative. ``cost`` weights the hinge loss relative to the regularisation
    term. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).where("label IN (0, 1)")
    examples = docs.select("doc_id", "text").join(valid_labels, "doc_id")
    ngrams = pa.array([], pa.list_(pa.int32()))
    is_positive = np.empty(0, bool)
    if counts := count_by_label(examples, 2):
        ngrams_col = apply_in_chunks(
            docs.sparkSession, _gram_lists, valid(col("text")), "array<int>"
        )
        quotas = {
            label: max(max_examples * count // sum(counts.values()), 1)
            for label, count in counts.items()
        }
        sample = collect_training_sample(
            examples, ngrams_col, quotas, counts, max_features
        )
        ngrams = sample["features"].combine_chunks()
        is_positive = sample["label"].to_numpy() == 1

    margins = np.zeros(len(ngrams))
    fold_ids = np.arange(len(ngrams)) % FOLDS
    for holdout in (fold_ids == fold for fold in range(FOLDS)):
        margins[holdout] = _fit_nbsvm(
            ngrams.filter(~holdout), is_positive[~holdout], cost
        ).margins(ngrams.filter(holdout))
    slope, offset = _fit_logistic(margins, is_positive)
    return replace(_fit_nbsvm(ngrams, is_positive, cost), slope=slope, offset=offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is high quality.

    Null or blank text is scored as a single empty word. Rows are processed independently, so identical texts
    get the same score, duplicates are preserved and empty input stays empty.
    """
    score = apply_in_chunks(
        docs.sparkSession, model.predict, valid(col("text")), "double"
    )
    return with_struct_fields(docs, struct(score.alias("score")))


def _gram_lists(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text. Every text yields at least one."""
    unique_words, word_indices, offsets = distinct_words(texts)

    def lag_hash(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[:-1]] = 0
        return shifted ^ (shifted >> 15)

    unigrams = hash_words(unique_words).astype(np.uint32)[word_indices]
    # A shape encodes the class of a word's first and last byte, and whether it repeats the previous word.
    edge_classes = b"".join(
        [word[:1] + word[-1:] or b"  " for word in unique_words]
    ).translate(_SHAPE_OF_BYTE)
    is_repeat = unigrams ^ (unigrams >> 15) == lag_hash(unigrams)
    shapes = (
        np.frombuffer(edge_classes, np.uint16)[word_indices] * np.uint32(2) + is_repeat
    ) * _HASH_MULTIPLIER
    shape_bigrams = (lag_hash(shapes) + shapes) * _HASH_MULTIPLIER
    ngrams = np.stack(
        [
            unigrams,
            (lag_hash(unigrams) + unigrams) * _HASH_MULTIPLIER,
            shapes,
            (lag_hash(shape_bigrams) + shapes) * _HASH_MULTIPLIER,
        ]
    )

    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    keys = sorted_distinct(
        (
            np.repeat(row_prefixes[:-1], np.diff(offsets))
            + (ngrams >> (32 - FEATURE_BITS))
        ).ravel()
    )
    features = (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, row_prefixes).astype(np.int32), features
    )


def _fit_nbsvm(
    ngrams: pa.ListArray, is_positive: np.ndarray, cost: float
) -> QualityModel:
    ratios = _log_count_ratios(ngrams, is_positive)
    feature_indices = [row.values.to_numpy() for row in ngrams]
    vectors = [
        scaled / max(np.linalg.norm(scaled), 1e-9)
        for scaled in map(ratios.take, feature_indices)
    ]
    weights, bias = _dual_coordinate_descent(
        feature_indices, vectors, np.where(is_positive, 1.0, -1.0).tolist(), cost
    )
    return QualityModel(ratios, weights, bias)


def _log_count_ratios(ngrams: pa.ListArray, is_positive: np.ndarray) -> np.ndarray:
    """Compute log-count ratios with add-one smoothing. Unseen n-grams get 0."""
    counts = [
        np.bincount(ngrams.filter(mask).values.to_numpy(), minlength=1 << FEATURE_BITS)
        for mask in (is_positive, ~is_positive)
    ]
    seen = counts[0] + counts[1] > 0
    positive_freqs, negative_freqs = (
        (count[seen] + 1) / (count[seen] + 1).sum() for count in counts
    )
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[seen] = np.log(positive_freqs / negative_freqs)
    return ratios


def _dual_coordinate_descent(
    feature_indices: list[np.ndarray],
    vectors: list[np.ndarray],
    labels: list[float],
    cost: float,
) -> tuple[np.ndarray, float]:
    """Optimise one dual variable at a time within ``[0, cost]``. The bias is the weight of a constant feature."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(labels)).tolist():
            vector = vectors[i]
            label = labels[i]
            old_alpha = alphas[i]
            gradient = (
                label * (float(weights.take(feature_indices[i]) @ vector) + bias) - 1
            )
            if old_alpha > 0 if gradient > 0 else old_alpha < cost:
                alphas[i] = min(
                    max(old_alpha - gradient / (float(vector @ vector) + 1), 0.0), cost
                )
                step = (alphas[i] - old_alpha) * label
                weights[feature_indices[i]] += step * vector
                bias += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _fit_logistic(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset by Newton's method. Smoothed targets keep them finite on separable margins."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    penalty = 1e-2
    for _ in range(50):
        probs = _logistic(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + penalty * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets) + penalty * coefs)
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
