"""SentencePiece vocabulary loading, and pre-tokenisation at boundaries that no piece can span."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece

from odograph.llm.tasks import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece replaces spaces with this marker and prepends one to every text.
SPACE_MARK = "▁"

# Maximum entry count and key length for the per-word cache, to bound worker memory.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 32

# Probe string that is changed by any normalisation or trimming.
_PROBE = " Ａ  b\t½\n "


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and scores by token id, the ids of pieces matched in text, and the 256 byte fallback ids."""

    pieces: list[str]
    scores: list[float]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    unknown_text: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, by default from the ``TOKENIZER_DIR`` directory. Executors do not need the file.

        The model must use byte fallback and apply no normalisation other than adding space markers, as is
        typical of current language models.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        byte_ids = list(filter(model.is_byte, all_ids))
        if len(byte_ids) != 256 or model.normalize(_PROBE) != _mark_spaces(_PROBE):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, which is not supported"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = [model.id_to_piece(token) for token in all_ids]
        ids = {
            pieces[token]: token
            for token in all_ids
            if not any(check(token) for check in special_checks)
        }
        scores = [model.get_score(token) for token in all_ids]
        return cls(
            pieces,
            scores,
            ids,
            byte_ids,
            model.unk_id(),
            model.decode([model.unk_id()]),
        )

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton yielding ``(last index, (id, length))`` per matched piece, by end index and then longest first."""
        automaton = ahocorasick.Automaton()
        for piece, token in self.ids.items():
            automaton.add_word(piece, (token, len(piece)))
        automaton.make_automaton()
        return automaton

    def fallback(self, text: str) -> list[int]:
        return [self.byte_ids[byte] for byte in text.encode()]

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Add space markers and split into words, returning distinct words, word indices and text offsets.

        Texts are split between any two characters that are never adjacent in a piece. No token spans such a
        boundary, so each distinct word can be tokenised once, independently. A character that appears in no
        piece becomes its own word.
        """
        marked_texts = [_mark_spaces(text) for text in texts.to_pylist()]
        codepoints, text_offsets = code_points(marked_texts)
        codepoint_to_id, can_split = self._neighbours
        char_ids = codepoint_to_id[codepoints]
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = can_split.ravel()[
            char_ids[:-1] * len(can_split) + char_ids[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        data = "".join(marked_texts).encode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(byte_offsets[boundaries]), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Character ids by code point (0 if in no piece), and a mask of id pairs that are never adjacent in a piece."""
        char_to_id = {
            char: char_id
            for char_id, char in enumerate(sorted(set("".join(self.ids))), start=1)
        }
        codepoint_to_id = np.zeros(0x110000, np.intp)
        codepoint_to_id[list(map(ord, char_to_id))] = list(char_to_id.values())
        can_split = np.ones((len(char_to_id) + 1,) * 2, bool)
        for left, right in {pair for piece in self.ids for pair in pairwise(piece)}:
            can_split[char_to_id[left], char_to_id[right]] = False
        return codepoint_to_id, can_split


class BoundedCache(dict):
    """Memoises values for short keys. The cache is cleared when full, which is much cheaper than LRU tracking."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value


def _mark_spaces(text: str) -> str:
    return SPACE_MARK + text.replace(" ", SPACE_MARK) if text else ""
