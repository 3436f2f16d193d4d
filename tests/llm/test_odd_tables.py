"""Contract tests for all row-wise operators on edge-case inputs."""

import pytest

from odograph.llm import (
    fingerprints,
    language,
    piece_codec,
    quality_classifier,
    quality_rules,
    token_counts,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    make_labelled_docs,
    generate_text,
    with_conflicting_columns,
)


def identify_language(docs):
    training_df = documents(
        docs.sparkSession,
        [generate_text(1), generate_text(2, lang="de")],
        langs=["en", "de"],
    )
    return language.identify_language(docs, language.fit_languages(training_df))


def score_quality(docs):
    spark = docs.sparkSession
    model = quality_classifier.fit_quality(
        documents(spark, [generate_text(1), "## ##"]),
        make_labelled_docs(spark, [(0, 1), (1, 0)]),
    )
    return quality_classifier.score_quality(docs, model)


def compare_with_null(docs):
    return fingerprints.compare_versions(docs, "lang")


OPERATORS = [
    fingerprints.with_merkle_tree,
    compare_with_null,
    piece_codec.encode,
    piece_codec.round_trip,
    token_counts.count_tokens,
    quality_rules.measure,
    identify_language,
    score_quality,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_each_row_gets_output_that_depends_only_on_its_text(spark, operator):
    empty_df = operator(documents(spark, []))
    assert empty_df.collect() == []
    output_columns = empty_df.columns[5:]

    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    ids = [*range(len(texts)), *[None] * len(texts), 0]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *texts[::-1], None], ids, [None] * len(ids))
    )
    rows = collect_sorted_by_doc_id(operator(docs))
    assert len(rows) == len(ids)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in output_columns
    )
    outputs_by_text = {}
    for row in rows:
        values = [row[name] for name in output_columns]
        assert None not in values and "mine" not in values
        assert outputs_by_text.setdefault(row.text or "", values) == values


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_row_count_when_all_texts_are_null(spark, operator):
    assert len(operator(documents(spark, [None, None])).collect()) == 2
