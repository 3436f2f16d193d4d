"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, updating ``text`` and ``n_chars`` as needed. Every stage accepts an empty
DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, min_by, struct, to_json, xxhash64

from odograph.llm import jaccard, language, line_dedup, pii
from odograph.llm.queries import pack_texts, read_documents
from odograph.llm.selection import with_ids, without_ids
from odograph.workspace import generate_temp_path, stored, materialize_to_parquet

# Normal prose scores 0.8 or higher. Fragments, unseen scripts and evenly mixed languages fall below this threshold.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages learned from ``docs``.

    Scoring uses only the text, so rows with a null or incorrect ``lang`` can pass, and duplicates are
    preserved. If no row has a language label, no language is learned and all rows are dropped.
    """
    scored_df = language.identify_language(
        _wrap_rows(docs), language.fit_languages(docs)
    )
    return _unwrap_rows(scored_df.where(col("score") >= MIN_LANGUAGE_SCORE))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are kept; null text becomes an empty string."""
    return _unwrap_rows(
        line_dedup.drop_common_lines(_wrap_rows(docs)), text=col("text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster of exact and near duplicates.

    Ties on id are broken by the smallest row hash. Null and blank texts form a single cluster.
    Rows with a null id cannot be compared and are all kept.
    """
    clusters = jaccard.jaccard_join(docs).join(docs.groupBy("doc_id").count(), "doc_id")
    duplicate_ids = stored(
        clusters.where("doc_id <> class_id OR count > 1").select("doc_id", "class_id")
    )
    lowest_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduped_df = (
        with_ids(_wrap_rows(docs), duplicate_ids.where("doc_id = class_id"))
        .groupBy("doc_id")
        .agg(lowest_hash_row)
    )
    return _unwrap_rows(without_ids(_wrap_rows(docs), duplicate_ids)).unionByName(
        _unwrap_rows(deduped_df)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, and terms that disclose it, with placeholders. All rows are kept; null text stays null."""
    return _unwrap_rows(
        pii.sanitise(_wrap_rows(docs), pii.find_disclosive_terms(docs)),
        text=col("sanitised"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Null or empty text yields a row with no assigned position."""
    return pack_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    temp_dir = generate_temp_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, text: Column | None = None) -> DataFrame:
    row = col("row")
    if text is not None:
        row = row.withField("text", text).withField(
            "n_chars", length(text).cast("long")
        )
    return wrapped_df.select(row.alias("row")).select("row.*")
