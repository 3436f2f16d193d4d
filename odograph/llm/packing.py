"""Best-fit packing of documents into training sequences, separating duplicates and same-source documents.

A document longer than a sequence is split into full-length pieces and a remainder; no other document is split.
Pieces are hash-partitioned into shards of bounded size, so a skewed source or duplicate cluster is spread across
all tasks. Within a shard, pieces are placed in descending order of length. Open bins are sorted by remaining
capacity, and each tracks its sources and duplicate clusters in bitmaps. The search starts at the fullest bin
that has room and scans forward until it finds one without a conflict.
"""

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from odograph.operators.ordering import get_shuffle_partitions
from odograph.workspace import stored

CAPACITY = 2_048
# Each shard leaves a few underfilled bins. At this shard size the wasted space is negligible.
SHARD_PIECES = 4_096

_PIECE = ["doc_id", "source", "cluster", "piece", "token_start", "n_tokens"]


def pack(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int = 1,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack the ``n_tokens`` tokens of every document into bins of ``capacity`` tokens.

    A bin holds at most one piece per ``cluster`` and ``max_per_source`` pieces per ``source``. A null source
    or cluster never conflicts. Returns one row per piece: ``doc_id``, ``source``, ``cluster``, its zero-based
    ``piece`` index, its ``token_start`` in the document, ``n_tokens``, ``bin_id`` and ``bin_offset``.

    A document with a null, zero or negative token count yields one row with 0 tokens and no bin. Every row is
    packed, including duplicates and rows with a null id. Ties are broken by id for pieces and by creation order
    for bins, so the result does not depend on input order. Other columns are ignored, and empty input produces
    empty output.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be at least 1")
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("total")
    doc_sizes = stored(
        docs.groupBy("doc_id", "source", "cluster", total_tokens).agg(
            count("*").alias("rows")
        )
    )
    last_piece = expr(f"greatest(total - 1, 0) div {capacity}")
    num_pieces = doc_sizes.agg(F.sum((last_piece + 1) * col("rows"))).first()[0] or 1
    num_shards = math.ceil(num_pieces / shard_pieces)

    start = col("piece") * capacity
    pieces = (
        doc_sizes.withColumn("row", explode(sequence(lit(1), "rows")))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .withColumns(
            {
                "token_start": start,
                "n_tokens": least(col("total") - start, lit(capacity)),
            }
        )
        .select(*_PIECE, pmod(xxhash64(*_PIECE, "row"), lit(num_shards)).alias("shard"))
    )
    schema = (
        StructType([pieces.schema[name] for name in _PIECE])
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    return (
        pieces.repartition(get_shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity, max_per_source),
            schema.toNullable(),
        )
    )


def _pack_shard(pieces: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE[:-1])]
    )
    lengths = pieces["n_tokens"].to_numpy()
    bins = _Bins(capacity, max_per_source)
    placements = np.array(
        list(
            map(
                bins.place,
                lengths.tolist(),
                _assign_conflict_bits(pieces["source"]),
                _assign_conflict_bits(pieces["cluster"]),
            )
        )
    )
    # Bins are numbered within their shard, so tasks can assign unique ids without coordination.
    bin_ids = (pieces["shard"].to_numpy() << 32) + placements[:, 0]
    bin_columns = [
        pa.array(values, mask=lengths == 0) for values in (bin_ids, placements[:, 1])
    ]
    return pa.table(
        [*pieces.select(_PIECE).columns, *bin_columns],
        [*_PIECE, "bin_id", "bin_offset"],
    )


def _assign_conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """Assign a distinct bit to each repeated value. Unique values and nulls cannot conflict and get 0."""
    codes = values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    repeated_codes = np.flatnonzero(np.bincount(codes[codes >= 0]) > 1)
    bit_by_code = {code: 1 << i for i, code in enumerate(repeated_codes.tolist())}
    return [bit_by_code.get(code, 0) for code in codes.tolist()]


class _Bins:
    """Tracks open bins as a sorted list of ``(remaining, bin_id, clusters, sources)``.

    ``sources[k]`` is the bitmap of sources that appear in a bin more than k times, so the last bitmap
    marks the sources that have reached ``max_per_source``.
    """

    def __init__(self, capacity: int, max_per_source: int):
        self._capacity = capacity
        self._no_sources = (0,) * max_per_source
        self._open: list[tuple[int, int, int, tuple[int, ...]]] = []
        self._opened = 0

    def place(self, length: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Place a piece in the best-fitting compatible bin, or a new one. Return the local bin id and offset."""
        if not length:
            return 0, 0
        for i in range(bisect_left(self._open, (length,)), len(self._open)):
            remaining, bin_id, clusters, sources = self._open[i]
            if not (sources[-1] & source_bit or clusters & cluster_bit):
                del self._open[i]
                break
        else:
            remaining, bin_id, clusters, sources = (
                self._capacity,
                self._opened,
                0,
                self._no_sources,
            )
            self._opened += 1
        if remaining > length:
            new_sources = tuple(
                mask | (prev & source_bit)
                for prev, mask in zip((-1, *sources), sources, strict=False)
            )
            insort(
                self._open,
                (remaining - length, bin_id, clusters | cluster_bit, new_sources),
            )
        return bin_id, self._capacity - remaining
