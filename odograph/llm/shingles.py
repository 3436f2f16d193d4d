"""Executor-side word shingling, MinHash signatures and per-tile Jaccard verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from odograph.llm.tasks import distinct_words, hash_words, sorted_distinct
from odograph.operators.batches import iter_complete_groups
from odograph.operators.graphs import compute_component_labels

TILE = ["low", "high"]

_MATRIX_CELLS = 1 << 22
_MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective LSH banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).recall(threshold) >= recall:
                    return banding
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def shingle_sets(texts: pa.Array, words: int) -> pa.ListArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. Every text has at least one."""
    unique_words, word_indices, offsets = distinct_words(pc.utf8_lower(texts))
    # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
    hashes = np.insert(
        hash_words(unique_words)[word_indices], np.repeat(offsets[1:], words - 1), 0
    )
    shingles = np.zeros(len(hashes) - words + 1, np.uint64)
    for shift in range(words):
        shingles = (
            (shingles ^ (shingles >> 29)) + hashes[shift : shift + len(shingles)]
        ) * _MIXER
    starts = offsets[:-1] + np.arange(len(texts)) * (words - 1)
    spans = zip(
        starts.tolist(),
        (starts + np.maximum(np.diff(offsets) - words + 1, 1)).tolist(),
        strict=True,
    )
    return pa.array(
        [sorted_distinct(shingles.view(np.int64)[start:end]) for start, end in spans],
        pa.list_(pa.int64()),
    )


def signatures(texts: pa.Array, words: int, banding: Banding) -> pa.StructArray:
    """Return the ``digest`` and ``size`` of each text's shingle set, and its MinHash LSH ``buckets``, one per band."""
    sets = shingle_sets(texts, words)
    shingles = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().astype(np.int64)
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    buckets = np.tile(
        np.arange(1, banding.bands + 1, dtype=np.uint64) * _MIXER, (len(sets), 1)
    )
    for band in range(banding.bands):
        bucket = buckets[:, band]
        for row in range(banding.rows):
            # Multiplying by an odd number permutes the values, which are already random.
            np.multiply(
                values,
                np.uint32(xxhash.xxh32_intdigest(b"%d/%d" % (band, row)) | 1),
                out=permuted,
            )
            bucket[:] = (
                (bucket ^ (bucket >> 29)) + np.minimum.reduceat(permuted, offsets[:-1])
            ) * _MIXER
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )
    bucket_lists = pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays(
        [digests, np.diff(offsets), bucket_lists], ["digest", "size", "buckets"]
    )


def verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched tile member ``a`` with its connected component root ``b`` and weighted link count.

    Input must be sorted by tile and ``block``. Each row has its ``shared`` shingles, its full set ``size``, and
    a ``weight``: the number of documents that a link to it represents.
    """
    for rows, starts in iter_complete_groups(batches, TILE):
        sets = rows["shared"].to_numpy()
        ids, sizes, weights, blocks = (
            rows[name].to_numpy() for name in ("doc_id", "size", "weight", "block")
        )
        roots = ids.copy()
        links = np.zeros(len(rows), np.int64)
        for start, end in pairwise([*starts.tolist(), len(rows)]):
            n_left = int(np.count_nonzero(blocks[start:end] == blocks[start]))
            left, right = _find_similar_pairs(
                sets[start:end], sizes[start:end], n_left, threshold
            )
            if len(left):
                np.add.at(
                    links,
                    start + np.append(left, right),
                    weights[start + np.append(right, left)],
                )
                roots[start:end] = ids[
                    start + compute_component_labels(left, right, end - start)
                ]
        yield pa.record_batch({"a": ids, "b": roots, "links": links}).filter(links > 0)


def _find_similar_pairs(
    sets: np.ndarray, sizes: np.ndarray, n_left: int, threshold: float
) -> tuple:
    """Find similar pairs between the first ``n_left`` sets and the rest, or among all sets if there are no others."""
    right_start = n_left % len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    # A shingle only needs a matrix column if it occurs on both sides, in different sets.
    run_starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    counts = np.diff(run_starts, append=len(shingles))
    is_shared = (
        (counts > 1)
        & (set_ids[run_starts] < n_left)
        & (set_ids[run_starts + counts - 1] >= right_start)
    )
    set_ids = set_ids[np.repeat(is_shared, counts)]
    columns = np.repeat(np.arange(is_shared.sum()), counts[is_shared])

    intersection = np.zeros((n_left, len(sets) - right_start))
    chunk_width = math.ceil(_MATRIX_CELLS / len(sets))
    for start, end in pairwise(
        np.searchsorted(columns, range(0, is_shared.sum() + chunk_width, chunk_width))
    ):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersection += incidence[:n_left] @ incidence[right_start:].T
    left, right = np.nonzero(
        intersection / (sizes[:n_left, None] + sizes[right_start:] - intersection)
        >= threshold
    )
    right += right_start
    return left[left < right], right[left < right]
