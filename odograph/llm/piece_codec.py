"""SentencePiece-compatible BPE encoding and decoding."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct

from odograph.llm.columns import with_struct_fields
from odograph.llm.prefix_table import PrefixTable
from odograph.llm.tasks import apply_in_chunks, valid
from odograph.llm.vocabulary import SPACE_MARK, Vocabulary


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text`` under the BPE ``model`` file, without BOS or EOS ids.

    Null or empty text yields no ids. Merges with equal scores are applied leftmost first. Rows are processed
    independently, so duplicates are preserved and empty input stays empty. An existing ``ids`` column is replaced.
    """
    codec = _Codec(Vocabulary.load(model))
    ids = apply_in_chunks(
        docs.sparkSession, codec.encode, valid(col("text")), "array<int>"
    )
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode(df: DataFrame, model: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are treated as the
    unknown piece. Each byte that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    codec = _Codec(Vocabulary.load(model))
    ids = coalesce(col("ids").cast("array<long>"), array())
    return df.withColumn(
        "decoded", apply_in_chunks(df.sparkSession, codec.decode, ids, "string")
    )


def round_trip(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Run ``decode(encode(docs))`` in a single Python worker to check what a tokenizer preserves."""
    codec = _Codec(Vocabulary.load(model))
    result = apply_in_chunks(
        docs.sparkSession,
        codec.round_trip,
        valid(col("text")),
        "ids array<int>, decoded string",
    )
    return with_struct_fields(docs, result)


class _Codec:
    def __init__(self, vocabulary: Vocabulary):
        if not set("".join(vocabulary.ids)) <= vocabulary.ids.keys():
            raise ValueError(
                "not a BPE model: some characters of its pieces are not pieces themselves"
            )
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_indices, text_offsets = self._vocabulary.words(texts)
        ids = self._table.encode(words).take(word_indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.pieces)), ids, vocabulary.unknown_id
        )
        row_offsets = np.append(0, np.cumsum(pc.list_value_length(id_lists).to_numpy()))
        data, offsets = _concat_selected(self._spellings, ids)
        is_control = np.diff(offsets) == 0
        texts = []
        for start, end in pairwise(row_offsets.tolist()):
            while start < end and is_control[start]:
                start += 1
            # Strip the space prefix added by encoding. Split at control ids, since no character can span one.
            has_prefix = start < end and vocabulary.pieces[ids[start]].startswith(
                SPACE_MARK
            )
            boundaries = [
                offsets[start] + has_prefix,
                *offsets[start:end][is_control[start:end]],
                offsets[end],
            ]
            texts.append(
                "".join(_decode_utf8(data[lo:hi]) for lo, hi in pairwise(boundaries))
            )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._vocabulary)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to decoded bytes. Control ids map to empty bytes."""
        vocabulary = self._vocabulary
        token_bytes = {
            token: piece.replace(SPACE_MARK, " ").encode()
            for piece, token in vocabulary.ids.items()
        }
        token_bytes |= {
            token: bytes([byte]) for byte, token in enumerate(vocabulary.byte_ids)
        }
        token_bytes[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        return pa.array(
            [token_bytes.get(token, b"") for token in range(len(vocabulary.pieces))],
            pa.large_binary(),
        )


def _concat_selected(
    values: pa.LargeBinaryArray, indices: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Concatenate the values at ``indices``. Return the bytes and their offsets, including the final end offset."""
    _, offsets, data = values.take(indices).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(indices) + 1)
    return data[: offsets[-1]].to_pybytes() if offsets[-1] else b"", offsets


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
        )
