"""Helpers for running NumPy code on a task's texts in bounded-size chunks."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# A chunk ends at whichever limit is reached first, but always contains at least one complete value.
CHUNK_SIZE = 1 << 20
CHUNK_ROWS = 1_024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_in_chunks(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to a non-null string or array column, in chunks of about ``CHUNK_SIZE`` elements.

    The function and any model bound to it are broadcast once to each Python worker, so its caches are reused
    by later tasks on that worker. If the session has no Arrow batch size configured, this sets it to a few
    chunks, because several copies of each batch are held in memory across the JVM and the worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_SIZE)
    broadcast_func = spark.sparkContext.broadcast(_PickleByValue(func))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, pieces(batch))

    return arrow_udf(apply, return_type)(values)


def pieces(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array of strings or lists into consecutive chunks within the size limits."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    weights = np.maximum(length_func(values).to_numpy(), CHUNK_SIZE // CHUNK_ROWS)
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // CHUNK_SIZE, prepend=-1)
    )
    return (
        values[start:end] for start, end in pairwise([*starts.tolist(), len(values)])
    )


class _PickleByValue:
    """Serialises a broadcast value with cloudpickle so it includes this package's code, as task closures do."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def valid(text: Column) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points, and each text's start offset followed by the final end offset."""
    codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codepoints, np.cumsum([0, *map(len, texts)])


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and dictionary-encode, returning distinct words, word indices and text offsets.

    A text with no words produces one empty word, so every text has at least one entry.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    unique_words = (
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    )
    return unique_words, encoded.indices.to_numpy(), words.offsets.to_numpy()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which for hashes is several times faster than the hash table in ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
