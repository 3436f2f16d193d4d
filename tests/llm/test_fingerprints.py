from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from odograph.llm.fingerprints import compare_versions, with_merkle_tree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
)


def compare_text_pairs(spark, pairs):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id long, text string, new string",
    )
    return collect_sorted_by_doc_id(compare_versions(df, "new"))


def test_merkle_roots_match_iff_texts_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "a\nb", "a\nb\n", "b\na", "a\n\nb", "ab"]
    roots = [
        row.fingerprint
        for row in collect_sorted_by_doc_id(with_merkle_tree(documents(spark, texts)))
    ]
    texts = [text or "" for text in texts]
    assert [roots.index(root) for root in roots] == [
        texts.index(text) for text in texts
    ]


def test_merkle_tree_covers_long_text_without_gaps(spark):
    text = "\n".join(generate_text(seed, 8) for seed in range(5_000))
    sections = with_merkle_tree(documents(spark, [text])).first().sections
    assert 400 < len(sections) < 900
    assert [
        text[leaf.start : leaf.end] for node in sections for leaf in node.paragraphs
    ] == text.splitlines(True)


def test_blank_line_ends_section_and_insertion_changes_only_one_section(spark):
    lines = [generate_text(seed, 8) for seed in range(200)]
    texts = [
        "\n".join(lines),
        "\n".join([*lines[:90], "inserted", *lines[90:]]),
        "a\n\nb",
    ]
    old, new, short = (
        row.sections
        for row in collect_sorted_by_doc_id(with_merkle_tree(documents(spark, texts)))
    )
    assert len({node.digest for node in old} - {node.digest for node in new}) == 1
    assert (short[-1].start, short[-1].end) == (3, 4)


def test_compare_versions_returns_removed_and_added_spans(spark):
    old = "één\n😀 two\nthree\nfour\n"
    new = "één\n😀 2\nthree\nfour\nfive"
    version = compare_text_pairs(spark, [(old, new)])[0].versions[0]
    assert [old[start:end] for start, end in version.removed] == ["😀 two\n"]
    assert [new[start:end] for start, end in version.added] == ["😀 2\n", "five"]


def test_similarity_treats_null_as_empty_and_ignores_paragraph_order(spark):
    rows = compare_text_pairs(
        spark, [(None, ""), ("a\nb\n", "b\na\n"), ("a", None), ("a\na\n", "a\n")]
    )
    assert [row.versions[0].likeness for row in rows] == pytest.approx([1, 1, 0, 2 / 3])
    assert [row.fingerprint == row.versions[0].fingerprint for row in rows] == [
        True,
        False,
        False,
        False,
    ]


@given(st.lists(st.tuples(st.text("ab\n"), st.text("ab\n")), min_size=30, max_size=30))
def test_similarity_is_fraction_of_text_in_common_paragraphs(spark, pairs):
    for (old, new), row in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        common = Counter(old.splitlines(True)) & Counter(new.splitlines(True))
        expected = (
            2 * len("".join(common.elements())) / len(old + new) if old + new else 1
        )
        assert row.versions[0].likeness == pytest.approx(expected)
