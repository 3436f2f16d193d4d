"""Count unigram tokens without materialising them.

An Aho-Corasick automaton finds all vocabulary pieces in a text. The Viterbi algorithm then tracks only the
best score and token count for each prefix, with no backpointers or token ids. Ties and unknown characters
are handled as in the unigram tokenizer: ties go to the path with the longest final piece, and an
out-of-vocabulary character scores 10 below the lowest-scoring piece and counts as one token per UTF-8 byte.
Scores are summed in double precision to match the ``tokenizers`` library.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from odograph.llm.columns import with_struct_fields
from odograph.llm.tasks import apply_in_chunks, valid
from odograph.llm.vocabulary import BoundedCache, Vocabulary

_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``path_score``: the length and total score of the best segmentation of the full ``text``.

    Vocabulary scores are treated as unigram scores regardless of the model type. Null or empty text gets 0 for
    both columns. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    counter = _TokenCounter(vocabulary or Vocabulary.load())
    counts = apply_in_chunks(
        docs.sparkSession,
        counter.count,
        valid(col("text")),
        "n_tokens long, path_score double",
    )
    return with_struct_fields(docs, counts)


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores) - _UNKNOWN_PENALTY

    def count(self, texts: pa.Array) -> pa.Array:
        words, word_ids, text_offsets = self._vocabulary.words(texts)
        paths = map(self._best_paths.__getitem__, words.to_numpy(zero_copy_only=False))
        per_word = np.fromiter(paths, [("score", "f8"), ("count", "f8")], len(words))
        text_ids = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        scores, counts = (
            np.bincount(text_ids, per_word[name][word_ids], len(texts))
            for name in ("score", "count")
        )
        return pa.StructArray.from_arrays(
            [counts.astype(np.int64), scores.astype(float)], ["n_tokens", "path_score"]
        )

    @cached_property
    def _best_paths(self) -> BoundedCache:
        return BoundedCache(self._best_path)

    def _best_path(self, word: str) -> tuple[float, int]:
        vocabulary = self._vocabulary
        scores = self._vocabulary.scores
        best_scores, counts = [0.0], [0]
        matches = vocabulary.automaton.iter(word)
        match = next(matches, None)
        for position, character in enumerate(word):
            score, count = -np.inf, 0
            while match and match[0] == position:
                token_id, length = match[1]
                if (candidate_score := best_scores[-length] + scores[token_id]) > score:
                    score = candidate_score
                    count = counts[-length] + 1
                match = next(matches, None)
            if (
                character not in vocabulary.ids
                and (candidate_score := best_scores[-1] + self._unknown_score) > score
            ):
                score = candidate_score
                count = counts[-1] + len(character.encode())
            best_scores.append(score)
            counts.append(count)
        return best_scores[-1], counts[-1]
