import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from odograph.llm import piece_codec, queries, vocabulary
from odograph.llm.token_counts import count_tokens
from odograph.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted_by_doc_id


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def hard_texts() -> list:
    """Return texts with competing and tied merges: concatenated random pieces and small-alphabet runs."""
    rng = random.Random(0)
    pieces = list(Vocabulary.load().ids)
    concatenated = [
        "".join(rng.choices(pieces, k=20)).replace("▁", rng.choice(["", " "]))
        for _ in range(1_500)
    ]
    runs = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 90)))
        for alphabet in ("  a", "=-", "an", ".*\n") * 100
    ]
    return [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *runs,
        *(" " * width for width in range(50)),
        " ".join(pieces),
        "ab" * 100_000,
    ]


def compute_unigram_counts(model: Vocabulary, texts: list) -> list[int]:
    piece_scores = [
        (piece, model.scores[token_id]) for piece, token_id in model.ids.items()
    ]
    tokenizer = Tokenizer(Unigram([("", 0.0), *piece_scores], unk_id=0))
    counts = []
    for text in texts:
        encoding = tokenizer.encode("▁" + text.replace(" ", "▁") if text else "")
        sizes = (
            1 if token_id else len(piece.encode())
            for token_id, piece in zip(encoding.ids, encoding.tokens, strict=True)
        )
        counts.append(sum(sizes))
    return counts


def test_sample_corpus_round_trip_matches_sentencepiece(
    spark, library, corpus_dir, corpus
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for row, document in zip(
        collect_sorted_by_doc_id(queries.bpe_round_trip(spark, corpus_dir)),
        corpus,
        strict=True,
    ):
        ids = library.encode(document["text"])
        assert row[1:] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )


def test_adversarial_texts_match_sentencepiece_with_small_word_cache(
    spark, library, hard_texts, monkeypatch
):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORDS", 500)
    rows = collect_sorted_by_doc_id(
        piece_codec.decode(piece_codec.encode(documents(spark, hard_texts)))
    )
    expected = library.encode([text or "" for text in hard_texts])
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == list(map(library.decode, expected))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(1)
    # Unknown and control tokens, spaces, words, and byte tokens that may or may not form valid UTF-8.
    candidate_ids = [
        0,
        1,
        2,
        28705,
        259,
        264,
        28708,
        *(3 + byte for byte in " A\n▁é".encode()),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(3_000)]
    rows = collect_sorted_by_doc_id(
        piece_codec.decode(
            spark.createDataFrame(
                list(enumerate(sequences)), "doc_id long, ids array<int>"
            )
        )
    )
    assert [(row.ids, row.decoded) for row in rows] == [
        (ids, library.decode(ids)) for ids in sequences
    ]


def test_decodes_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(0, None), (1, [None]), (2, [-1]), (3, [1 << 40])],
        "doc_id long, ids array<long>",
    )
    assert [
        row.decoded for row in collect_sorted_by_doc_id(piece_codec.decode(df))
    ] == ["", " ⁇ ", " ⁇ ", " ⁇ "]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        piece_codec.round_trip(malformed_df).select("decoded").first().decoded == "a�b"
    )


def test_token_counts_match_unigram_tokenizer(spark, hard_texts, corpus_dir, corpus):
    model = Vocabulary.load()
    rows = collect_sorted_by_doc_id(
        count_tokens(documents(spark, hard_texts))
    ) + collect_sorted_by_doc_id(queries.token_counts(spark, corpus_dir))
    assert [row.n_tokens for row in rows] == compute_unigram_counts(
        model, hard_texts + [row["text"] for row in corpus]
    )


@pytest.mark.parametrize("seed", range(3))
def test_tie_breaking_matches_unigram_tokenizer(spark, seed):
    rng = random.Random(seed)
    # Length-based scores make all segmentations tie, and "é" occurs within pieces but is not a piece itself.
    pieces = sorted(
        {"".join(rng.choices("abé▁", k=rng.randint(2, 4))) for _ in range(60)}
        | set("ab▁")
    )
    ids = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = Vocabulary(pieces, [-float(len(piece)) for piece in pieces], ids, [], 0, "")
    texts = ["".join(rng.choices("aabbé 漢", k=rng.randint(0, 30))) for _ in range(500)]
    rows = collect_sorted_by_doc_id(count_tokens(documents(spark, texts), model))
    assert [row.n_tokens for row in rows] == compute_unigram_counts(model, texts)
