"""File and directory utilities for the cluster's file system."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

from odograph.operators.ordering import get_shuffle_partitions

_LINES_PER_BLOCK = 2_000
_TRACK_FILE_NAME_PATTERN = r"^(-?\d+)_(-?\d+)\."


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API, which Spark's own readers and writers also use."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._path_type(path))
        self.path = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_type(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._path_type(self / pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        ]

    def adopt(self, source: str, name: str) -> None:
        """Atomically move a fully written directory into this one, so readers never see partial output."""
        self.create()
        if self.holds(name) or not self._files.rename(
            self._path_type(source), self._path_type(self / name)
        ):
            raise OSError(f"could not move {source} to {self / name}")

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path_type(self / name))

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only use this on directories the caller created."""
        if not self._files.delete(self._path_type(self / name), True):
            raise OSError(f"could not delete {self / name}")


def write_text_files(chunks: DataFrame, output_dir: str) -> int:
    """Write the ``text`` of consecutive rows with the same ``name`` to one file, and return the file count.

    Spark's writers do not support custom file names, so tasks write the files directly. A retried task rewrites
    the same files. ``output_dir`` must be new or empty; a ``_SUCCESS`` marker signals that the write is complete.
    """
    target = HadoopFolder(chunks.sparkSession, output_dir)
    if target.find("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    file_counts = chunks.select("name", col("text").cast("binary")).mapInArrow(
        partial(_write_partition, uri=target.uri.replace("s3a://", "s3://")),
        "files long",
    )
    total_files = file_counts.agg(F.sum("files")).first()[0] or 0
    target.mark("_SUCCESS")
    return total_files


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.to_pydict().values(), strict=True)
    )
    file_count = 0
    for name, file_chunks in groupby(chunks, key=itemgetter(0)):
        if ".." in name.split("/"):
            raise ValueError(f"the file name {name!r} leaves its folder")
        if "/" in name:
            file_system.create_dir(f"{root}/{name.rpartition('/')[0]}")
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as file:
            file.writelines(text for _, text in file_chunks)
        file_system.move(temp_path, f"{root}/{name}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a table of files across all tasks. It has few, large rows, so scans produce too few partitions."""
    return files.repartition(get_shuffle_partitions(files.sparkSession), "file_id")


def unpack_track_files(files: DataFrame, output_dir: str, extension: str) -> None:
    """Write each row of a track file table to ``<user_id>_<file_id>.<extension>``."""
    name = format_string(f"%d_%d.{extension}", "user_id", "file_id")
    write_text_files(
        repartition_files(files).select(
            name.alias("name"), col("file_text").alias("text")
        ),
        output_dir,
    )


def read_track_files(spark: SparkSession, input_dir: str, extension: str) -> DataFrame:
    """Read each non-empty ``<user_id>_<file_id>.<extension>`` file as a row. See also ``find_skipped_track_files``."""
    files = spark.read.text(
        input_dir,
        wholetext=True,
        pathGlobFilter=f"*.{extension}",
        recursiveFileLookup=True,
    )
    return files.select(
        *_extract_ids(col("_metadata.file_name")), col("value").alias("file_text")
    ).dropna()


def find_skipped_track_files(
    spark: SparkSession, input_dir: str, extension: str
) -> DataFrame:
    """Return the ``path``, IDs and ``fault`` of each ``empty`` or ``misnamed`` file, without reading file contents."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter=f"*.{extension}",
        recursiveFileLookup=True,
    )
    # Spark includes empty files in the listing but excludes them from the scan.
    listed_files = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )
    scanned_files = files.select(
        _decode_path("_metadata.file_path"), lit(True).alias("has_content")
    )
    reason = when(expr("user_id IS NULL OR file_id IS NULL"), "misnamed").when(
        isnull("has_content"), "empty"
    )
    return (
        listed_files.select(_decode_path("path"))
        .join(scanned_files, "path", "left")
        .select("*", *_extract_ids(substring_index("path", "/", -1)))
        .select("path", "user_id", "file_id", reason.alias("fault"))
        .dropna(subset="fault")
    )


def _extract_ids(name: Column) -> list[Column]:
    return [
        regexp_extract(name, _TRACK_FILE_NAME_PATTERN, group)
        .try_cast("long")
        .alias(column)
        for group, column in enumerate(("user_id", "file_id"), start=1)
    ]


def _decode_path(uri: str) -> Column:
    return url_decode(
        replace(regexp_replace(uri, r"^(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    ).alias("path")


def explode_lines(files: DataFrame) -> DataFrame:
    """Split each file on LF or CRLF into one row per ``line``, with a 1-based ``line_no``.

    Lines are repartitioned in blocks so that a very large file is parsed by multiple tasks.
    """
    size = _LINES_PER_BLOCK
    blocks = f"transform(sequence(1, size(lines), {size}), start -> struct(start, slice(lines, start, {size})))"
    return (
        files.select("file_id", "user_id", split("file_text", r"\r?\n").alias("lines"))
        .selectExpr("file_id", "user_id", f"inline_outer({blocks}) AS (start, block)")
        .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "start")
        .selectExpr("file_id", "user_id", "start", "posexplode(block) AS (index, line)")
        .selectExpr("file_id", "bigint(start + index) AS line_no", "user_id", "line")
    )
