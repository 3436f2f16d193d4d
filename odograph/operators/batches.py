"""Find group boundaries in a task's sorted Arrow batches."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def group_starts(rows: pa.RecordBatch | pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row."""
    columns = [rows[key].to_numpy(zero_copy_only=False) for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(True, key_changed))


def equal_key_spans(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, slice]]:
    """Return a (key, row slice) pair for each group in a non-empty batch."""
    starts = group_starts(batch, keys)
    key_values = zip(
        *(batch[key].take(starts).to_pylist() for key in keys), strict=True
    )
    return zip(
        key_values,
        (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(batch)])),
        strict=True,
    )


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rechunk batches into tables of complete groups, yielding each table with its group start indices.

    Processing thousands of small groups in one NumPy call is much faster than one call per group.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = group_starts(batch, keys)[-1]
        if last_start:
            table = pa.Table.from_batches([*buffered, batch[:last_start]])
            yield table, group_starts(table, keys)
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, group_starts(table, keys)
