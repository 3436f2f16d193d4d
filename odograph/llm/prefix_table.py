"""BPE encoding by dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: running
BPE on the pair's text returns the same two tokens. Each prefix therefore has exactly one possible last token:
the piece that ends there and is compatible with the last token of the preceding prefix. A single pass over the
matches of an Aho-Corasick automaton fills the table, and backtracking recovers the ids. Runtime is linear in
the length of the text.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from odograph.llm.tasks import code_points
from odograph.llm.vocabulary import BoundedCache, Vocabulary

# Words up to this length are vectorised, one character per step. Longer words are too rare to benefit.
_SHORT_WORD_LENGTH = 48


class PrefixTable:
    """BPE word encoder. Each automaton state is the longest suffix of the input that is a prefix of some piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # An empty sentinel token precedes the first token of each word.
        self._pieces = [*vocabulary.pieces, ""]
        self._nothing = len(vocabulary.pieces)
        self._sizes = np.array([len(piece) for piece in self._pieces])
        self._scores = {
            piece: vocabulary.scores[token] for piece, token in vocabulary.ids.items()
        }
        self._beginnings = sorted(
            {piece[:end] for piece in vocabulary.ids for end in range(len(piece) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        token_ids = vocabulary.ids | {"": self._nothing}
        self._longest_match = np.array(
            [_longest_suffix_id(prefix, token_ids) for prefix in self._beginnings]
        )
        self._next_match = np.array(
            [_longest_suffix_id(piece[1:], token_ids) for piece in self._pieces]
        )
        self._next_state, self._compatible = _MemoisedPairFunction(
            self._transition
        ), _MemoisedPairFunction(self._survive_merging)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word produced by ``Vocabulary.words``."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        chars, offsets = code_points(word_list)
        starts, lengths = offsets[:-1], np.diff(offsets)
        can_batch = (lengths <= _SHORT_WORD_LENGTH) & (
            self._next_state(np.zeros_like(starts), chars[starts]) > 0
        )
        batch_indices = np.flatnonzero(can_batch)
        fallback_indices = np.flatnonzero(~can_batch)

        last_token = self._last_tokens(
            chars, starts[batch_indices], lengths[batch_indices]
        )
        ends = self._token_ends(
            last_token, starts[batch_indices], lengths[batch_indices]
        )
        ids = pa.ListArray.from_arrays(
            ends.searchsorted(offsets).astype(np.int32),
            last_token[ends].astype(np.int32),
        )
        fallback_ids = pa.array(
            [self._encode_alone(word_list[i]) for i in fallback_indices], ids.type
        )
        output_indices = np.arange(len(words))
        output_indices[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays([ids, fallback_ids]).take(output_indices)

    def _last_tokens(
        self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the last token of the prefix ending at each character of the given words."""
        last_token = np.zeros(len(chars), np.int64)
        state = np.zeros_like(starts)
        starts = starts[np.argsort(-lengths.astype(np.int8), kind="stable")]
        for step in range(lengths.max(initial=0)):
            positions = starts[: np.count_nonzero(lengths > step)] + step
            state = self._next_state(state[: len(positions)], chars[positions])
            match = self._longest_match[state]
            while len(positions):
                size = self._sizes[match]
                prev_token = np.where(
                    size <= step, last_token[positions - size], self._nothing
                )
                last_token[positions] = match
                incompatible = np.flatnonzero(self._compatible(prev_token, match) == 0)
                positions = positions[incompatible]
                match = self._next_match[match[incompatible]]
        return last_token

    def _token_ends(
        self, last_token: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the position of each token's last character by backtracking from the end of each word."""
        is_end = np.zeros(len(last_token), bool)
        positions = starts + lengths - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - self._sizes[last_token[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return np.flatnonzero(is_end)

    def _encode_alone(self, word: str) -> list[int]:
        """Encode one long word without vectorisation, or apply byte fallback to an out-of-vocabulary character."""
        vocabulary = self._vocabulary
        compatible = self._compatible.of_pair
        if word[0] not in vocabulary.ids:
            return vocabulary.fallback(word)
        last_token = [self._nothing]
        for position, (match, size) in vocabulary.automaton.iter(word):
            if len(last_token) == position + 1 and compatible[last_token[-size], match]:
                last_token.append(match)
        ids, end = [], len(word)
        while end:
            ids.append(last_token[end])
            end -= len(self._pieces[ids[-1]])
        return ids[::-1]

    def _transition(self, state: int, code_point: int) -> int:
        return _longest_suffix_id(
            self._beginnings[state] + chr(code_point), self._states
        )

    def _survive_merging(self, left: int, right: int) -> bool:
        """Check whether BPE on two tokens' text reproduces them. The best-scoring merge wins, leftmost on ties."""
        pieces = [piece for piece in (self._pieces[left], self._pieces[right]) if piece]
        get_score = self._scores.get
        parts = list("".join(pieces))
        merge_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            i = merge_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(parts[i - 1] + parts[i], -math.inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts == pieces


def _longest_suffix_id(text: str, ids: dict[str, int]) -> int:
    """Return the id of the longest suffix of ``text`` in ``ids``, which must contain the empty string."""
    while text not in ids:
        text = text[1:]
    return ids[text]


class _MemoisedPairFunction:
    """Applies an expensive function of two integers element-wise. Arguments and results must fit in 21 bits.

    Uses a direct-mapped cache: each slot stores the latest argument pair that hashed to it, with its result.
    """

    _BITS = 21
    _MASK = (1 << _BITS) - 1

    def __init__(self, compute: Callable[[int, int], int]):
        self.of_pair = BoundedCache(lambda pair: compute(*pair))
        self._slots = np.full(1 << self._BITS, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << self._BITS | right
        slots = (keys * 0x1E3779B97F4A7C15) >> (64 - self._BITS) & self._MASK
        entries = self._slots[slots]
        if len(misses := np.flatnonzero(entries >> self._BITS != keys)):
            pairs = zip(left[misses].tolist(), right[misses].tolist(), strict=True)
            results = np.fromiter(
                map(self.of_pair.__getitem__, pairs), np.int64, len(misses)
            )
            self._slots[slots[misses]] = entries[misses] = (
                keys[misses] << self._BITS | results
            )
        return entries & self._MASK
