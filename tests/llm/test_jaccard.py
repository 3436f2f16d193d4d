import random
from collections import defaultdict

import pytest

from odograph.llm import jaccard, queries, shingles
from odograph.llm.jaccard import jaccard_join
from odograph.llm.shingles import Banding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    with_conflicting_columns,
)


def brute_force_clusters(texts: dict) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().encode().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    neighbours = defaultdict(set)
    for a, left in shingle_sets.items():
        for b, right in shingle_sets.items():
            if a < b and 9 * len(left & right) >= 4 * (len(left) + len(right)):
                neighbours[a].add(b)
                neighbours[b].add(a)
    cluster_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += neighbours[node]
    return [
        (
            a,
            cluster_ids[a],
            len(neighbours[a]),
            min(b for b in {a, *neighbours[a]} if shingle_sets[b] == shingle_sets[a]),
        )
        for a in sorted(shingle_sets)
    ]


def result(df) -> list[tuple]:
    return [tuple(row) for row in collect_sorted_by_doc_id(df)]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_selects_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.999999, 192) == Banding(bands=35, rows=5)
    assert Banding(34, 5).recall(0.8) < 0.999999 <= Banding(35, 5).recall(0.8)
    assert Banding.for_recall(0.8, 0.9, 192).rows > 5
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_clusters({row["doc_id"]: row["text"] for row in corpus})
    assert result(queries.near_duplicates(spark, corpus_dir)) == expected


def test_large_buckets_are_tiled_without_missing_or_duplicate_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 2_000)
    base = generate_text(1, 140)
    passage = generate_text(2, 90)
    texts = [apply_random_edits(base, seed, 1 + seed % 3) for seed in range(150)]
    texts += (
        [base] * 60
        + [texts[0]] * 3
        + [f"{passage} {generate_text(seed, 20)}" for seed in range(10, 70)]
    )
    joined_df = jaccard_join(documents(spark, texts), block_documents=16)
    assert result(joined_df) == brute_force_clusters(dict(enumerate(texts)))


def test_templated_pages_and_shared_passages_skip_pairwise_comparison(
    spark, monkeypatch
):
    def tile_places_spy(sets_df, *args):
        compared_counts.append(sets_df.count())
        return original_tile_places(sets_df, *args)

    original_tile_places = jaccard._tile_places
    compared_counts = []
    monkeypatch.setattr(jaccard, "_tile_places", tile_places_spy)
    # Documents with the same shared shingles that match directly, only transitively, or not at all.
    texts = [f"{generate_text(1, 100)} page{n}" for n in range(80)] + [
        generate_text(2, 104)
    ]
    texts += [
        generate_text(2 + n % 2, 104) + "".join(f" w{n}x{k}" for k in range(20))
        for n in range(80)
    ]
    texts += [
        f"{generate_text(4, 100)} own{n} {generate_text(n + 10, 30 + n)}"
        for n in range(40)
    ] + [texts[0]] * 2
    assert result(jaccard_join(documents(spark, texts))) == brute_force_clusters(
        dict(enumerate(texts))
    )
    assert compared_counts == [4]


def test_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    words = generate_text(3, 200).split()
    long_text = generate_text(4, 60_000)
    # 80 of 100 shingles meets the threshold exactly and 79 does not; the shortest text joins the cluster transitively.
    texts = [" ".join(words[: num_shingles + 4]) for num_shingles in (100, 80, 79, 64)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 300),
        texts[0].upper().replace(" ", "\n "),
        *EDGE_CASE_TEXTS,
    ]
    rows = result(jaccard_join(with_conflicting_columns(documents(spark, texts))))
    assert rows == brute_force_clusters(dict(enumerate(texts)))
    assert rows[:4] == [(0, 0, 2, 0), (1, 0, 4, 1), (2, 0, 2, 2), (3, 0, 2, 3)]


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    text = generate_text(5, 200)
    docs = documents(
        spark,
        [
            text,
            text,
            apply_random_edits(text, 1, 1),
            text,
            generate_text(6),
            generate_text(7),
        ],
        ids=[1, 1, 2, None, 3, 3],
    )
    assert result(jaccard_join(docs)) == [(1, 1, 1, 1), (2, 1, 1, 2), (3, 3, 0, 3)]


def test_empty_input(spark):
    assert result(jaccard_join(documents(spark, []))) == []
