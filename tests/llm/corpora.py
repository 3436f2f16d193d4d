"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "th he in er an on ing ed ou wh".split(),
    "de": "sch ung keit ie pf tz ä ü ber ch".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "tabs\tand\r\nreturns\n",
    "12345 67890",
    "ÄÖÜ ß İ ǅ ½ Ａ 漢字 😀 \U0010ffff � \ufeff \x00 \x85 \xa0 \u2028",
    "▁marks▁▁ <s> <unk> <0x41>",
    " " * 70 + "x",
    "a" * 3_000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "record document kept found terms term row label stratum limit lines key batch high low block version digest "
    "total rows piece shard col score ids spans severity n_lines fingerprint versions class_id"
).split()


def generate_text(seed: int, words: int = 60, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    columns = {
        "doc_id": ids or range(len(texts)),
        "text": texts,
        "lang": langs or ["en"] * len(texts),
        "source": [f"site{i % 7}" for i in range(len(texts))],
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(pa.table(columns, DOCUMENTS_SCHEMA))


def make_labelled_docs(spark: SparkSession, labels: list[tuple]) -> DataFrame:
    return spark.createDataFrame(labels, "doc_id long, quality int")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted_by_doc_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
