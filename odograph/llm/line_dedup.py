"""Incremental line-level deduplication: remove lines shared by many documents from a corpus ingested in batches.

The index is stored as LSM-style *runs*: Parquet tables of line hashes and their document counts,
bucketed and sorted by hash. A sort-merge anti join removes the hashes already known to be common from
each new batch, and the rest are written as a level-0 run. Whenever ``fan_out`` runs share a level they
are compacted into one run at the next, so n batches leave O(log n) runs and rewrite a hash O(log n) times.
All runs use the same bucketing, so merging them needs no shuffle.

Text is split on newlines; null or empty text is one empty line. A line's key is the line with surrounding
whitespace trimmed and A-Z lowercased. Lines with an empty key are always kept. Rows with the same
id and text count as one document, and a null id is treated like any other id.
"""

import string
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from odograph.llm.columns import (
    WHITE_SPACE,
    document_key,
    let,
    unique_column_name,
    text_or_empty,
    hash128,
    with_struct_fields,
    join_document_results,
)
from odograph.operators.ordering import get_shuffle_partitions
from odograph.sources.files import HadoopFolder
from odograph.workspace import generate_temp_path, stored

MIN_DOCUMENTS = 10

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, documents bigint"


def drop_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, n_batches: int = 5
) -> DataFrame:
    """Remove from every ``text`` the lines whose key occurs in at least ``min_documents`` documents.

    The input is added to a new index in ``n_batches`` batches, which bounds the size of each counting job without
    affecting the result. Lines are removed only after indexing completes, so early batches are cleaned too. All
    rows are kept, including duplicates, and gain ``n_lines`` (before removal) and ``n_dropped``, overwriting any
    columns with those names. Null text becomes an empty string, and empty input gives empty output.
    """
    spark = docs.sparkSession
    lines = line_hashes(docs).withColumn("batch", pmod("document.high", lit(n_batches)))
    path = generate_temp_path(spark, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    index = LineIndex(spark, generate_temp_path(spark, "line-runs"), min_documents)
    for batch_id in range(n_batches):
        index.add(batch_id, lines.where(col("batch") == batch_id))
    return index.strip(docs, lines)


def line_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: ``document``, zero-based ``position`` and key hash (``high``, ``low``)."""
    split_docs = docs.select(
        document_key().alias("document"), split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select(
        "document", posexplode(transform("lines", _key)).alias("position", "key")
    )
    hashed = lines.where("key <> ''").select(
        "document", "position", hash128("key").alias("hash")
    )
    return hashed.select("document", "position", "hash.*")


def _key(line: Column) -> Column:
    def lowercase_ascii(trimmed: Column) -> Column:
        # lower() matches translate() on pure ASCII text and is much faster.
        translated = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
        return when(octet_length(trimmed) == length(trimmed), lower(trimmed)).otherwise(
            translated
        )

    return let(btrim(line, lit(WHITE_SPACE)), lowercase_ascii)


@dataclass(frozen=True, order=True)
class Run:
    """Metadata for a run holding the line counts of batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return f"run-{self.first}-{self.last}-{self.level}-{self.buckets}"


class LineIndex:
    """An index of levelled runs in one directory. Another session can reopen it with the same ``min_documents``.

    A run is active from when its directory is committed until a compacted run supersedes it. Runs are never
    modified or deleted, so a job that fails at any point can be safely restarted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = MIN_DOCUMENTS,
        fan_out: int = 4,
    ):
        if min_documents < 1 or fan_out < 2:
            raise ValueError("min_documents must be at least 1 and fan_out at least 2")
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._min_documents = min_documents
        self._fan_out = fan_out

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        all_runs = [
            Run(*map(int, name.split("-")[1:])) for name in self._folder.find("run-*")
        ]
        return sorted(
            run
            for run in all_runs
            if not any(
                other.level > run.level and other.first <= run.first <= other.last
                for other in all_runs
            )
        )

    def admit(self, batch_id: int, docs: DataFrame) -> DataFrame:
        """Index a new batch of documents and return it without the lines known to be common so far."""
        lines = stored(line_hashes(docs))
        self.add(batch_id, lines)
        return self.strip(docs, lines)

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index a batch's ``line_hashes``. Ids must be non-negative and increasing; replayed batches are skipped."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            n_buckets = (
                runs[-1].buckets if runs else get_shuffle_partitions(self._spark)
            )
            counts = lines.groupBy(*_HASH_COLUMNS).agg(
                count_distinct("document").alias("documents")
            )
            counts_to_write = counts.join(
                self._common(runs).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
            self._write(Run(batch_id, batch_id, 0, n_buckets), counts_to_write)
        self._compact()

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove the common lines from ``docs``. ``lines`` must be the ``line_hashes`` of ``docs``."""
        # Materialise as an unbucketed table so both sides shuffle and Spark can split skewed partitions.
        common_hashes = stored(self._common(self.runs()))
        retained_lines = lines.join(
            common_hashes.hint("merge"), _HASH_COLUMNS, "left_anti"
        )
        positions = stored(
            retained_lines.groupBy("document").agg(
                collect_set("position").alias("found")
            )
        )
        temp_col = unique_column_name(docs, "kept")
        cleaned = let(
            split(text_or_empty(), "\n"),
            lambda doc_lines: _filter_lines(doc_lines, coalesce(temp_col, array())),
        )
        return with_struct_fields(
            join_document_results(docs, positions, temp_col), cleaned
        ).drop(temp_col)

    def _compact(self) -> None:
        while (
            len(latest := self.runs()[-self._fan_out :]) == self._fan_out
            and latest[0].level == latest[-1].level
        ):
            merged_run = Run(
                latest[0].first, latest[-1].last, latest[0].level + 1, latest[0].buckets
            )
            self._write(merged_run, self._merged(latest))

    def _common(self, runs: list[Run]) -> DataFrame:
        return (
            self._merged(runs)
            .where(col("documents") >= self._min_documents)
            .select(*_HASH_COLUMNS)
        )

    def _merged(self, runs: list[Run]) -> DataFrame:
        tables = [self._read(run) for run in runs] or [
            self._spark.createDataFrame([], _RUN_SCHEMA).limit(0)
        ]
        # The no-op filter forces a row-based union. With columnar batches, Spark 4.1 plans as if matching
        # buckets were co-located but then concatenates the partitions, which yields partial sums.
        counts = reduce(
            DataFrame.union, (table.where("documents > 0") for table in tables)
        )
        return counts.groupBy(*_HASH_COLUMNS).agg(F.sum("documents").alias("documents"))

    def _write(self, run: Run, counts: DataFrame) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        staging_path = self._folder / f"draft-{table}"
        writer = (
            counts.repartition(run.buckets, *_HASH_COLUMNS)
            .write.bucketBy(run.buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        writer.saveAsTable(table, format="parquet", path=staging_path)
        self._spark.sql(f"DROP TABLE {table}")
        self._folder.adopt(staging_path, run.name)

    def _read(self, run: Run) -> DataFrame:
        """Read a run through a short-lived external table, since Spark only gets bucket metadata from its catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        keys = ", ".join(_HASH_COLUMNS)
        location = (self._folder / run.name).replace("'", r"\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def _filter_lines(lines: Column, retained_positions: Column) -> Column:
    """Rebuild the text from the lines at ``retained_positions`` plus blank lines, and return it with line counts."""
    blank_positions = array_compact(
        transform(lines, lambda line, i: when(btrim(line, lit(WHITE_SPACE)) == "", i))
    )
    return let(
        sort_array(concat(retained_positions, blank_positions)),
        lambda positions: struct(
            array_join(transform(positions, lambda i: lines[i]), "\n").alias("text"),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(positions)).cast("long").alias("n_dropped"),
        ),
    )
