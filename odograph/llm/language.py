"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams that two texts share, for every length up
to ``MAX_NGRAM_LENGTH``, normalised so that self-similarity is 1. A one-vs-rest kernel ridge regression is
fitted per language. The Nystroem method restricts the regressions to a small set of landmark texts.

The kernel is an inner product of presence vectors. A text's scores ``(presence @ landmarks.T) @ duals``
are therefore computed as ``presence @ (landmarks.T @ duals)``: one matrix product per batch of texts,
whose cost does not depend on the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from odograph.llm.columns import with_struct_fields
from odograph.llm.sampling import count_by_label, collect_training_sample
from odograph.llm.tasks import code_points, apply_in_chunks, valid

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed to feature indices of this many bits. With MAX_LANGUAGES, this caps the model at 128 MB.
NGRAM_HASH_BITS = 16
MAX_LANGUAGES = 512

_BATCH_ROWS = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier holding the language labels and a weight per hashed n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            raw_scores = np.concatenate(
                [
                    _normalised_dot(presence, self.weights)
                    for presence in _iter_presence_matrices(texts)
                ]
            )
            non_empty = texts.to_numpy(zero_copy_only=False) != ""
            labels[non_empty] = np.array(self.languages, object)[
                raw_scores[non_empty].argmax(axis=1)
            ]
            scores[non_empty] = (
                raw_scores[non_empty].max(axis=1).clip(0, 1).astype(float).round(4)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_languages(
    docs: DataFrame,
    max_examples: int = 4_000,
    max_features: int = 16_000_000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no id, no language or no letters.

    Training uses a sample of at most ``max_examples`` full texts, balanced across languages, with at most
    ``max_features`` n-grams in total. With no training examples, the model always predicts ``und``.
    """
    examples = docs.select("doc_id", "text", col("lang").alias("label")).dropna(
        subset=["doc_id", "label"]
    )
    empty_model = LanguageModel([], np.empty((0, 0), np.float32))
    if not (label_counts := count_by_label(examples, MAX_LANGUAGES)):
        return empty_model
    ngrams = apply_in_chunks(
        docs.sparkSession, _extract_ngrams, _text_if_has_letter(), "array<int>"
    )
    quotas = dict.fromkeys(label_counts, max(max_examples // len(label_counts), 1))
    sample = collect_training_sample(
        examples.where(_has_letter()), ngrams, quotas, label_counts, max_features
    )
    if not len(sample):
        return empty_model

    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    features = [row.values.to_numpy() for row in sample["features"]]
    basis = np.zeros(
        (1 << NGRAM_HASH_BITS, min(max(landmarks, len(languages)), len(features))),
        np.float32,
    )
    for column, row in enumerate(_round_robin_indices(labels)[: basis.shape[1]]):
        basis[features[row], column] = len(features[row]) ** -0.5
    kernel = np.array(
        [basis[row].sum(axis=0) / len(row) ** 0.5 for row in features], float
    )
    normal_matrix = kernel.T @ kernel + ridge * (basis.T @ basis)
    duals = np.linalg.lstsq(
        normal_matrix, kernel.T @ np.eye(len(languages))[labels], rcond=1e-10
    )[0]
    return LanguageModel(languages.tolist(), basis @ duals.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of the whole ``text``, and its ``score`` from 0 to 1.

    Text that is null or has no letters gets ``und`` and a score of 0. Text in an unseen script scores near 0.
    Ties are broken alphabetically. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_in_chunks(
            docs.sparkSession,
            model.predict,
            _text_if_has_letter(),
            "lang_pred string, score double",
        ),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _text_if_has_letter() -> Column:
    return valid(when(_has_letter(), col("text")))


def _iter_presence_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one boolean matrix per batch, marking the hashed n-grams present in each text."""
    for start in range(0, len(texts), _BATCH_ROWS):
        batch = [
            f" {text.lower()} "
            for text in texts[start : start + _BATCH_ROWS].to_pylist()
        ]
        char_codes, offsets = code_points(batch)
        # An extra scratch row collects the n-grams that cross a text boundary.
        presence = np.zeros((len(batch) + 1, 1 << NGRAM_HASH_BITS), bool)
        row_starts = np.repeat(
            np.arange(len(batch)) << NGRAM_HASH_BITS, np.diff(offsets)
        )
        hashes = np.ones(len(char_codes) + 1, np.uint32)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + char_codes[shift:]
            ) * _HASH_MULTIPLIER
            presence.ravel()[
                row_starts[: len(hashes)] + (hashes >> (32 - NGRAM_HASH_BITS))
            ] = True
            row_starts[np.maximum(offsets[1:] - 1 - shift, offsets[:-1])] = (
                len(batch) << NGRAM_HASH_BITS
            )
        yield presence[:-1]


def _normalised_dot(presence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalised rows of ``presence`` by ``weights``, skipping all-zero columns."""
    active_cols = np.flatnonzero(presence.any(axis=0))
    features = presence.take(active_cols, axis=1).astype(float)
    return (
        features @ weights[active_cols] / np.sqrt(features.sum(axis=1, keepdims=True))
    )


def _extract_ngrams(texts: pa.Array) -> pa.Array:
    indices = [
        np.flatnonzero(row).astype(np.int32)
        for presence in _iter_presence_matrices(texts)
        for row in presence
    ]
    return pa.array(indices, pa.list_(pa.int32()))


def _round_robin_indices(labels: np.ndarray) -> np.ndarray:
    """Return row indices in round-robin order: the first row of each language, then the second, and so on."""
    by_label = np.argsort(labels, kind="stable")
    rank = np.arange(len(labels)) - np.searchsorted(labels[by_label], labels[by_label])
    return by_label[np.argsort(rank, kind="stable")]
