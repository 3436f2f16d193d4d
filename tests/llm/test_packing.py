import random
from collections import Counter, defaultdict

import pytest

from odograph.llm import queries
from odograph.llm.packing import CAPACITY, pack
from tests.llm.corpora import collect_sorted_by_doc_id, with_conflicting_columns


def make_sized_docs(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, cluster long, n_tokens long"
    )


def generate_skewed_docs(num_docs: int, max_tokens: int) -> list[tuple]:
    rng = random.Random(num_docs)
    sources = ["hot"] * 4 + [None, *"abcdefg"]
    clusters = [0] * 20 + [None] * 20 + list(range(60))
    return [
        (n, rng.choice(sources), rng.choice(clusters), rng.randint(1, max_tokens))
        for n in range(num_docs)
    ]


def brute_force_packing(docs: list[tuple], capacity: int, max_per_source: int) -> dict:
    bins, assignments = [], {}
    for doc in sorted(docs, key=lambda doc: (-doc[3], doc[0])):
        doc_id, source, cluster, length = doc
        candidate_bins = [
            (capacity - used, bin_id)
            for bin_id, bin_docs in enumerate(bins)
            if (used := sum(other[3] for other in bin_docs)) + length <= capacity
            and (
                source is None
                or [other[1] for other in bin_docs].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [other[2] for other in bin_docs])
        ]
        remaining, bin_id = min(candidate_bins, default=(capacity, len(bins)))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(doc)
        assignments[doc_id] = (bin_id, capacity - remaining)
    return assignments


def validate_and_get_fill_ratio(rows: list, capacity: int) -> float:
    bins = defaultdict(list)
    for row in rows:
        bins[row.bin_id].append(row)
    for bin_rows in bins.values():
        used = 0
        for row in sorted(bin_rows, key=lambda row: row.bin_offset):
            assert row.bin_offset == used
            used += row.n_tokens
        assert used <= capacity
        for name in ("source", "cluster"):
            values = [row[name] for row in bin_rows if row[name] is not None]
            assert len(values) == len(set(values))
    return sum(row.n_tokens for row in rows) / (capacity * len(bins))


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_assigns_each_chunk_to_best_fit_compatible_bin(spark, max_per_source):
    docs = generate_skewed_docs(400, 40)
    rows = pack(
        make_sized_docs(spark, docs), capacity=64, max_per_source=max_per_source
    ).collect()
    assert {
        row.doc_id: (row.bin_id, row.bin_offset) for row in rows
    } == brute_force_packing(docs, 64, max_per_source)


def test_sharded_packing_assigns_each_token_once_regardless_of_row_order(spark):
    docs = generate_skewed_docs(3_000, 150)
    rows = pack(make_sized_docs(spark, docs), capacity=64, shard_pieces=500).collect()
    assert validate_and_get_fill_ratio(rows, 64) > 0.95
    chunk_counts = Counter(
        (row.doc_id, row.piece, row.token_start, row.n_tokens) for row in rows
    )
    expected_chunks = [
        (n, start // 64, start, min(64, size - start))
        for n, *_, size in docs
        for start in range(0, size, 64)
    ]
    assert chunk_counts == Counter(expected_chunks)
    assert set(
        pack(
            make_sized_docs(spark, docs[::-1]).repartition(5),
            capacity=64,
            shard_pieces=500,
        ).collect()
    ) == set(rows)


def test_edge_case_rows(spark):
    docs = [
        (1, "a", 1, None),
        (2, "a", 1, 0),
        (3, "a", 1, -5),
        (4, "b", 2, 3),
        (4, "b", 2, 3),
        (None, None, None, 8),
    ]
    rows = collect_sorted_by_doc_id(
        pack(with_conflicting_columns(make_sized_docs(spark, docs)), capacity=8)
    )
    assert [(row.n_tokens, row.bin_id) for row in rows] == [
        *[(0, None)] * 3,
        (3, 1),
        (3, 2),
        (8, 0),
    ]
    assert (
        pack(make_sized_docs(spark, [(1, None, None, 10**7)]), capacity=1_000)
        .select("bin_id")
        .distinct()
        .count()
        == 10**4
    )
    assert pack(make_sized_docs(spark, [])).collect() == []


def test_sample_corpus_is_packed_with_high_fill_ratio(spark, corpus_dir, corpus):
    rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert {row.doc_id for row in rows} == {document["doc_id"] for document in corpus}
    assert validate_and_get_fill_ratio(rows, CAPACITY) > 0.98
