"""The email address in these tests is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from odograph.llm.piece_codec import encode
from odograph.workspace import stored
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = generate_text(99, 6)
    long_text = generate_text(0, 3_000)
    clean_texts = {n: generate_text(n, 150) for n in range(1, 30)} | {0: long_text}
    texts = {n: f"{text}\n{footer}" for n, text in clean_texts.items()}
    texts |= {
        30: None,
        31: "12 34",
        32: "漢字文" * 20,
        33: texts[1],
        34: clean_texts[2] + " more",
    }
    texts[35], clean_texts[35] = (
        f"{generate_text(35)}{' thhe' * 10} {suffix}"
        for suffix in ("someone@example.org", "[EMAIL]")
    )
    docs = documents(
        spark,
        list(texts.values()),
        list(texts),
        [None if n == 32 else "en" for n in texts],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    token_counts = Counter()
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        token_counts[row.doc_id] += row.n_tokens
    expected = encode(
        documents(spark, list(clean_texts.values()), list(clean_texts))
    ).collect()
    assert token_counts == {row.doc_id: len(row.ids) for row in expected}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", {None: 1, 1: 2, 2: 1, 3: 1, 10: 0, 11: 0}),
        ("line_dedup", {None: 1, 1: 2, 2: 1, 3: 1, 10: 1, 11: 1}),
        ("near_duplicates", {None: 1, 1: 1, 2: 0, 3: 1, 10: 1, 11: 0}),
        ("personal_data", {None: 1, 1: 2, 2: 1, 3: 1, 10: 1, 11: 1}),
        ("packing", {None: 1, 1: 2, 2: 1, 10: 1, 11: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, stage, kept):
    texts = [
        generate_text(0),
        generate_text(1),
        generate_text(1),
        generate_text(1),
        generate_text(3, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, 1, 1, 2, 3, *range(10, 10 + len(EDGE_CASE_TEXTS))]
    docs = with_conflicting_columns(
        documents(spark, texts, ids, ["en"] * 5 + [None] * len(EDGE_CASE_TEXTS))
    )
    result_df = stored(STAGES[stage](spark, docs.replace("site1", None), ""))
    rows = result_df.collect()
    assert {
        doc_id: sum(row.doc_id == doc_id for row in rows) for doc_id in kept
    } == kept
    if stage != "packing":
        assert result_df.dtypes == docs.dtypes
        assert all(
            row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


@pytest.mark.parametrize("stage", STAGES)
def test_each_stage_handles_empty_input(spark, stage):
    assert STAGES[stage](spark, stored(documents(spark, [])), "").collect() == []
