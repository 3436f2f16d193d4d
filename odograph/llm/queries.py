"""Predefined corpus queries. Each applies one operator to the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    xxhash64,
)

from odograph.llm import (
    jaccard,
    language,
    line_dedup,
    packing,
    piece_codec,
    pii,
    quality_classifier,
    quality_rules,
)
from odograph.llm.columns import text_or_empty
from odograph.llm.sampling import in_fold
from odograph.llm.token_counts import count_tokens
from odograph.workspace import stored

MIN_GOOD_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.jaccard_join(read_documents(spark, data_dir))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and remaining text digest."""
    deduplicated = line_dedup.drop_common_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return piece_codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out one fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = quality_classifier.fit_quality(
        docs, read_labels(spark, data_dir).where(~held_out)
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, with a false rejection rate of at most 5% per language."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    metrics = stored(quality_rules.measure(docs).drop("text"))
    cutoffs = quality_rules.calibrate(metrics, read_labels(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_cols = ("base_failed", "kept", "rejected_by", "severity", "cutoff")
    return quality_rules.apply_cutoffs(metrics, cutoffs).select(
        "doc_id", *metric_cols, *result_cols
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and score of each document's best unigram segmentation."""
    return count_tokens(read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", "path_score"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = language.identify_language(
        docs, language.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in 2,048-token training sequences."""
    return pack_texts(read_documents(spark, data_dir))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by BPE token count, assigning identical texts to the same cluster."""
    encoded = piece_codec.encode(docs.select("doc_id", "source", "text"))
    return packing.pack(
        encoded.withColumns(
            {"n_tokens": size("ids"), "cluster": xxhash64(text_or_empty())}
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of its PII matches and disclosive terms."""
    docs = read_documents(spark, data_dir)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.sanitise(docs, pii.find_disclosive_terms(docs)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in pii.KINDS),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "term")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
