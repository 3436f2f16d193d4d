import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from odograph.llm import queries
from odograph.llm.quality_rules import apply_cutoffs, binomial_cdf, calibrate, measure
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    make_labelled_docs,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ONE_RULE = {"noise": ("noise", 1.0)}


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def noisy(spark, rows):
    """Build metrics and labels DataFrames from (stratum, noise, quality) tuples."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, noise double, quality int"
    )
    return df.withColumns({"n_words": lit(50), "base_failed": lit(False)}), df


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], k=rng.randint(0, 60)))
        for _ in range(300)
    ]
    text_at_repeat_limit = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        text_at_repeat_limit,
        text_at_repeat_limit.replace(generate_text(1, 40), generate_text(1, 39)),
    ]
    texts += [
        generate_text(2, 9),
        generate_text(2, 10),
        generate_text(3, 50_000) + " " + generate_text(3, 99),
        "x " * 50_000,
    ]
    rows = collect_sorted_by_doc_id(
        measure(documents(spark, texts)).select("doc_id", *COUNT_COLUMNS)
    )
    assert [row[1:] for row in rows] == list(map(brute_force, texts))


def test_sample_corpus_filter_drops_low_quality_and_keeps_high_quality_docs(
    spark, corpus_dir, corpus
):
    rows = collect_sorted_by_doc_id(queries.quality_filter_results(spark, corpus_dir))
    assert [row[1:7] for row in rows] == [
        brute_force(document["text"]) for document in corpus
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    evaluated = [
        (row, document)
        for row, document in zip(rows, corpus, strict=True)
        if row.cutoff and not row.base_failed
    ]
    confusion_matrix = Counter(
        (document["quality"], row.kept) for row, document in evaluated
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 1),
        (1, 1),
        (0, 59),
        (3, 20),
        (2, 21),
        (5, 100),
        (100, 100),
        (70, 2_000),
        (130, 2_000),
    ]
    df = spark.createDataFrame(cases, "hits long, trials long")
    actual = [
        row[0] for row in df.select(binomial_cdf(df.hits, df.trials, 0.05)).collect()
    ]
    expected = [
        sum(Fraction(math.comb(n, j) * 19 ** (n - j), 20**n) for j in range(k + 1))
        for k, n in cases
    ]
    assert actual == pytest.approx(list(map(float, expected)), rel=1e-10)


def test_required_sample_size_grows_with_number_of_strata(spark):
    # 0.95^59 is just below 0.05, and 0.95^72 just below half of that.
    def calibrate_cutoffs(sample_sizes):
        rows = [
            (stratum, 0.1, 1)
            for stratum, size in sample_sizes.items()
            for _ in range(size)
        ]
        return {
            row.stratum: row.cutoff
            for row in calibrate(*noisy(spark, rows), rules=ONE_RULE).collect()
        }

    assert calibrate_cutoffs({"a": 58}) == {}
    assert calibrate_cutoffs({"a": 59}) == {"a": 1}
    assert calibrate_cutoffs({"a": 71, None: 72}) == {None: 1}


def test_false_rejection_bound_holds_in_all_strata_when_bad_docs_lower_cutoffs(spark):
    rng = random.Random(1)
    # Noise in good documents is uniform on [0, scale], so each cutoff's true false rejection rate is known.
    rows = [
        (str(scale), rng.uniform(0, scale), 1)
        for scale in range(1, 21)
        for _ in range(500)
    ]
    rows += [
        (str(scale), rng.uniform(0.5, 1.2) * scale, 0)
        for scale in range(1, 21)
        for _ in range(700)
    ]
    cutoffs = calibrate(
        *noisy(spark, rows), max_false_rejection=0.2, rules=ONE_RULE
    ).collect()
    rates = [1 - row.cutoff / int(row.stratum) for row in cutoffs]
    assert len(rates) == 20 and 0.02 < min(rates) and max(rates) <= 0.2


def test_cutoff_is_inclusive_and_uncalibrated_strata_use_only_base_rules(spark):
    metrics_df, _ = noisy(
        spark, [("a", 2.0, 1), ("a", 2.01, 1), (None, 3.5, 1), ("b", 99.0, 1)]
    )
    cutoffs_df = spark.createDataFrame(
        [("a", 2.0), (None, 3.0)], "stratum string, cutoff double"
    )
    rows = collect_sorted_by_doc_id(
        apply_cutoffs(metrics_df, cutoffs_df, rules=ONE_RULE)
    )
    assert [(row.kept, row.rejected_by) for row in rows] == [
        (True, None),
        *[(False, "noise")] * 2,
        (True, None),
    ]


def test_edge_case_rows_and_labels(spark):
    texts = [
        *(generate_text(n) for n in range(60)),
        generate_text(0).replace(" ", " | "),
        generate_text(0).upper(),
        None,
        generate_text(0),
        generate_text(1),
    ]
    metrics_df = measure(
        with_conflicting_columns(documents(spark, texts, [*range(63), 0, None]))
    )
    labels = [(n, 1) for n in range(60)] * 2 + [
        (60, 0),
        (60, 1),
        (61, None),
        (62, 1),
        (None, 1),
    ]
    cutoffs_df = calibrate(metrics_df, make_labelled_docs(spark, labels))
    assert [(row.good, row.bad) for row in cutoffs_df.collect()] == [(60, 1)]
    rows = collect_sorted_by_doc_id(apply_cutoffs(metrics_df, cutoffs_df))
    assert [row.rejected_by for row in rows] == [
        *[None] * 61,
        "symbols",
        "capitals",
        "base",
        None,
    ]
    assert {(row.stratum, row.limit) for row in rows} == {("mine", "mine")}


def test_empty_input(spark):
    metrics_df = measure(documents(spark, []))
    assert (
        apply_cutoffs(
            metrics_df, calibrate(metrics_df, make_labelled_docs(spark, []))
        ).collect()
        == []
    )
