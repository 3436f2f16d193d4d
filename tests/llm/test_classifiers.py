import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, crc32, lit, when

from odograph.llm import language, quality_classifier, queries
from odograph.llm.language import fit_languages, identify_language
from odograph.llm.quality_classifier import fit_quality, score_quality
from odograph.llm.sampling import collect_training_sample
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    collect_sorted_by_doc_id,
    make_labelled_docs,
    generate_text,
    with_conflicting_columns,
)


def compute_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_accuracy_on_held_out_set(spark, corpus_dir, corpus):
    rows = collect_sorted_by_doc_id(queries.languages(spark, corpus_dir))
    assert [row.held_out for row in rows] == [
        compute_fold(row.doc_id, 4) == 2 for row in rows
    ]
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(rows, corpus, strict=True)
        if row.held_out
    ]
    assert np.mean(correct) > 0.96
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_recall_per_class_on_held_out_set(spark, corpus_dir, corpus):
    rows = collect_sorted_by_doc_id(queries.quality_scores(spark, corpus_dir))
    assert [row.held_out for row in rows] == [
        compute_fold(row.doc_id, 5) == 0 for row in rows
    ]
    for quality in (0, 1):
        held_out = [
            row
            for row, doc in zip(rows, corpus, strict=True)
            if row.held_out and doc["quality"] == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out]) >= 0.9
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_labels_and_unrelated_columns_do_not_affect_scores(
    spark, data_root, tmp_path
):
    source_dir = f"{data_root}/sf0.001"
    id_hash = crc32(col("doc_id").cast("string").cast("binary"))
    docs_df = (
        queries.read_documents(spark, source_dir)
        .withColumn("source", lit("other"))
        .repartition(3)
    )
    masked_lang = when(id_hash % 4 == 2, "xx").otherwise(docs_df.lang)
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(id_hash % 5 == 0, 1 - col("quality")).otherwise(col("quality"))
    queries.read_labels(spark, source_dir).withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for query in (queries.languages, queries.quality_scores):
        assert collect_sorted_by_doc_id(
            query(spark, str(tmp_path))
        ) == collect_sorted_by_doc_id(query(spark, source_dir))


def test_scores_equal_kernel_ridge_regression_when_every_example_is_a_landmark(spark):
    def kernel(left, right):
        def extract_ngrams(text):
            return {
                f" {text} "[i : i + n]
                for n in range(1, 5)
                for i in range(len(text) + 3 - n)
            }

        return np.array(
            [
                [
                    len(a & b) / (len(a) * len(b)) ** 0.5
                    for b in map(extract_ngrams, right)
                ]
                for a in map(extract_ngrams, left)
            ]
        )

    langs = sorted(SYLLABLES) * 8
    train_texts, test_texts = (
        [generate_text(seed + n, 6, lang) for n, lang in enumerate(langs)]
        for seed in (0, 100)
    )
    dual_coefs = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        np.tile(np.eye(3), (8, 1)),
    )
    model = fit_languages(documents(spark, train_texts, langs=langs), ridge=0.1)
    rows = collect_sorted_by_doc_id(
        identify_language(documents(spark, test_texts), model)
    )
    assert [row.lang_pred for row in rows] == langs
    assert [row.score for row in rows] == pytest.approx(
        (kernel(test_texts, train_texts) @ dual_coefs).max(axis=1).clip(0, 1), abs=0.02
    )


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["abcde fg", "", "x", "é😀", "abcde fg"]
    for extract_ngrams in (language._extract_ngrams, quality_classifier._gram_lists):
        assert extract_ngrams(pa.array(texts)).to_pylist() == [
            extract_ngrams(pa.array([text]))[0].as_py() for text in texts
        ]


def test_handles_rare_languages_invalid_examples_and_unseen_characters(spark):
    langs = ["en"] * 300 + ["ru"] * 5
    texts = [generate_text(n, 30, lang) for n, lang in enumerate(langs)]
    ids = [*range(305), 305, 306, 307, None, 0]
    train_df = documents(
        spark,
        [*texts, None, "123", "word", "word", texts[0]],
        ids,
        [*langs, "a", "b", None, "c", "en"],
    )
    model = fit_languages(
        with_conflicting_columns(train_df), max_examples=80, landmarks=8
    )
    assert model.languages == ["en", "ru"]
    test_df = documents(
        spark, [generate_text(999, 30, "ru"), None, "", "1 + 2", "漢字文" * 9]
    )
    rows = collect_sorted_by_doc_id(identify_language(test_df, model))
    assert [(row.lang_pred, row.score) for row in rows[1:4]] == [("und", 0)] * 3
    assert rows[0].lang_pred == "ru" and rows[0].score > 0.7 and rows[4].score < 0.1


def test_empty_training_set_yields_default_predictions(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["some text"])
    assert identify_language(docs_df, fit_languages(empty_df)).first()[-2:] == (
        "und",
        0,
    )
    assert (
        score_quality(docs_df, fit_quality(empty_df, make_labelled_docs(spark, [])))
        .first()
        .score
        == 0.5
    )


def test_learns_bigrams_despite_invalid_labels(spark):
    texts = [
        f"{generate_text(n, 5)} {'not bad but good' if n % 2 else 'not good but bad'} {generate_text(-n, 5)}"
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(150)] + [
        (1, 1),
        (150, None),
        (151, 7),
        (None, 1),
        (999, 0),
        (200, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, texts[0]], [*range(201), 0])
    )
    rows = collect_sorted_by_doc_id(
        score_quality(docs_df, fit_quality(docs_df, make_labelled_docs(spark, labels)))
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in rows if 150 <= row.doc_id < 200
    )


def test_single_class_training_set_always_predicts_that_class(spark):
    docs_df = documents(spark, [generate_text(n) for n in range(12)])
    model = fit_quality(docs_df, make_labelled_docs(spark, [(n, 1) for n in range(9)]))
    assert all(row.score > 0.8 for row in score_quality(docs_df, model).collect())


def test_coordinate_descent_finds_maximum_margin():
    # The maximum-margin separator of -1 and 1 has weight 1 and zero bias; the point 4 is not a support vector.
    feature_indices = [np.array([0])] * 3
    feature_values = [np.array([value], np.float32) for value in (-1, 1, 4)]
    weights, bias = quality_classifier._dual_coordinate_descent(
        feature_indices, feature_values, [-1.0, 1.0, 1.0], cost=10
    )
    assert (weights[0], bias) == pytest.approx((1, 0), abs=0.05)


def test_training_sample_respects_size_limits(spark):
    examples_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "IF(id < 20, 'rare', 'common') AS label"
    )
    class_counts = {"common": 1_980, "rare": 20}
    features = array_repeat("doc_id", 10)
    labels = collect_training_sample(
        examples_df, features, {"common": 50, "rare": 50}, class_counts, 10**6
    )["label"].to_pylist()
    assert labels.count("rare") == 20 and 30 < labels.count("common") <= 80
    assert (
        len(
            collect_training_sample(
                examples_df, features, {"common": 50, "rare": 50}, class_counts, 255
            )
        )
        == 25
    )
