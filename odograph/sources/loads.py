"""Tables with idempotent writes, so jobs can retry after a failure without duplicating or losing rows.

A table is a directory of numbered *loads*. Each load is written to a hidden staging directory and
committed by renaming it, and an existing load number is never rewritten. Only erasure modifies a load,
by writing a new revision of it. Like Spark's streaming checkpoints, this requires atomic renames and a
single writer per table at a time.
"""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, regexp_extract
from pyspark.sql.types import StructType

from odograph.operators import joins
from odograph.sources.files import HadoopFolder

_BASE_MARKER = "_REPLACES_EARLIER_LOADS"
_REVISED_MARKER = "_REVISED"
_STREAM_MARKER_PREFIX = "_WRITTEN_BY_STREAM_"
_VERSION_COLUMN = "_version"
# Suffix appended to a load's directory name once per revision.
_REVISED = "r"


class LoadTable:
    """A table stored as incremental loads. Streaming queries pass their batch ID as the load number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self._written_here: set[str] = set()

    def loads(self) -> list[int]:
        return sorted(
            {
                int(name.removeprefix("load=").rstrip(_REVISED))
                for name in self.folder.find("load=*")
            }
        )

    def next_load(self) -> int:
        return max(self.loads(), default=-1) + 1

    def has(self, load: int) -> bool:
        """Return whether a load is committed. In a streaming query, raise if another writer committed it."""
        if not (load_dir := self._latest_name(load)):
            return False
        query_id = get_streaming_query_id(self.spark)
        if query_id and not self.folder.holds(
            f"{load_dir}/{_STREAM_MARKER_PREFIX}{query_id}"
        ):
            raise FileExistsError(
                f"{self.folder / load_dir} is another job's, or this one's progress was lost"
            )
        return True

    def append(self, rows: DataFrame, load: int | None = None) -> DataFrame:
        """Append rows as the given load (by default the next one) and return the stored load."""
        return self._write(rows, load, replaces_earlier=False)

    def replace(self, rows: DataFrame, load: int | None = None) -> DataFrame:
        """Write a base load that supersedes all earlier loads on read."""
        return self._write(rows, load, replaces_earlier=True)

    def adopt(self, source_path: str, load: int) -> None:
        """Commit an existing directory as the given load."""
        self.folder.adopt(source_path, _format_load_partition(load))

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Iterate over load numbers in descending order, optionally only those below ``before``.

        Passing ``before`` avoids listing all loads, however long a stream has been running.
        """
        if before is None:
            return reversed(self.loads())
        return (load for load in reversed(range(before)) if self._latest_name(load))

    def current_loads(self, before: int | None = None) -> list[int]:
        """Return the loads in the current snapshot, or in the snapshot before the given load."""
        loads = []
        for load in self.newest_first(before):
            loads.append(load)
            if self.folder.holds(f"{self._latest_name(load)}/{_BASE_MARKER}"):
                break
        return loads[::-1]

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_loads(self.current_loads(before))

    def read_loads(self, loads: Sequence[int]) -> DataFrame:
        if not loads:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load([self.folder / self._latest_name(load) for load in loads])

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the appended rows as a stream, starting from the first load."""
        self.folder.create()
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return reader.load(self.folder.path, recursiveFileLookup=True, **options)

    def erase(self, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` by writing new revisions of only the affected loads, current or superseded."""
        load_col = regexp_extract(
            "_metadata.file_path", r"/load=(\d+)[^/]*/[^/]*$", 1
        ).cast("long")
        if not (loads := self.loads()):
            return
        matched_df = joins.filter_by_keys(
            self.read_loads(loads).select(*keys.columns, load_col.alias("_load")), keys
        )
        for (load,) in matched_df.select("_load").distinct().collect():
            load_dir = self._latest_name(load)
            staging_dir = self._draft(
                self.read_loads([load]).join(keys, keys.columns, "left_anti")
            )
            for marker in self.folder.find(
                f"{load_dir}/{{{_BASE_MARKER},{_STREAM_MARKER_PREFIX}*}}"
            ):
                self.folder.mark(staging_dir + marker.removeprefix(load_dir))
            self.folder.mark(_REVISED_MARKER)
            self.folder.mark(f"{load_dir}/{_REVISED_MARKER}")
            self.folder.adopt(self.folder / staging_dir, load_dir + _REVISED)
            self._written_here.add(load_dir + _REVISED)

    def purge(self) -> list[str]:
        """Delete old revisions and orphaned staging directories this instance wrote; return the other stale paths."""
        latest_dirs = set(map(self._latest_name, self.loads()))
        stale_dirs = set(self.folder.find("{load=,_draft-}*")) - latest_dirs
        for name in stale_dirs & self._written_here:
            self.folder.remove(name)
        return [self.folder / name for name in sorted(stale_dirs - self._written_here)]

    def _write(
        self, rows: DataFrame, load: int | None, replaces_earlier: bool
    ) -> DataFrame:
        load = self.next_load() if load is None else load
        if not self.has(load):
            staging_dir = self._draft(rows)
            if replaces_earlier:
                self.folder.mark(f"{staging_dir}/{_BASE_MARKER}")
            if query_id := get_streaming_query_id(self.spark):
                self.folder.mark(f"{staging_dir}/{_STREAM_MARKER_PREFIX}{query_id}")
            self.adopt(self.folder / staging_dir, load)
            self._written_here.add(_format_load_partition(load))
        return self.read_loads([load])

    def _draft(self, rows: DataFrame) -> str:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self._written_here.add(staging_dir)
        rows.select(*self.schema.names).write.format(self.file_format).save(
            self.folder / staging_dir
        )
        return staging_dir

    def _latest_name(self, load: int) -> str | None:
        """Return the directory name of a load's latest revision. Only tables with revisions need a listing."""
        load_dir = _format_load_partition(load)
        if self.folder.holds(load_dir) and not self.folder.holds(
            f"{load_dir}/{_REVISED_MARKER}"
        ):
            return load_dir
        return (
            max(self.folder.find(f"{load_dir}*"), default=None)
            if self.folder.holds(_REVISED_MARKER)
            else None
        )


class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows; reads return the latest row per key.

    The table is compacted every ``compact_after`` versions, which bounds how many a reader has to merge.
    Files are sorted by key, so lookups of a few keys can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns, self.keys = schema.names, list(keys)
        self.compact_after = compact_after
        self.versions = LoadTable(
            spark, path, StructType([*schema]).add(_VERSION_COLUMN, "long")
        )

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace rows, which must be unique by key. An existing version is left unchanged."""
        changes = rows.select(
            *self.columns, lit(version).cast("long").alias(_VERSION_COLUMN)
        )
        previous_loads = self.versions.current_loads(before=version)
        if len(previous_loads) < self.compact_after:
            self.versions.append(changes.sortWithinPartitions(*self.keys), version)
        else:
            compacted_df = self._latest(
                changes.unionByName(self.versions.read_loads(previous_loads))
            )
            self.versions.replace(
                compacted_df.sortWithinPartitions(*self.keys), version
            )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot or the one before a version, optionally filtered to the keys in ``matching``."""
        loads = self.versions.current_loads(before)
        rows = self.versions.read_loads(loads)
        if matching is not None and loads:
            rows = joins.filter_by_keys(rows, matching)
        return (self._latest(rows) if len(loads) > 1 else rows).select(*self.columns)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self.keys]
        return rows.groupBy(*self.keys).agg(
            *(max_by(name, _VERSION_COLUMN).alias(name) for name in value_cols)
        )


def get_streaming_query_id(spark: SparkSession) -> str | None:
    """Return the streaming query's ID when called within a micro-batch. The ID is stable across restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _format_load_partition(load: int) -> str:
    return f"load={load:010d}"
