"""Build tracks incrementally from micro-batches, handling duplicate and late-arriving points."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, sequence, struct
from pyspark.sql.types import StructType

from odograph.operators import joins
from odograph.operators.ordering import last_non_null, group_and_sort, previous
from odograph.sources.loads import KeyedTable, LoadTable
from odograph.workspace import cached


class LiveTracks:
    """Stores tracks and detects which steps (pairs of consecutive points) each batch changes.

    Tracks are identified by ``keys`` and deduplicated on ``ts``, keeping the smallest ``fix``, a struct of the given
    DDL fields. A batch that only appends to a track needs just its last point, which is stored in ``heads``. A late
    point requires the track's earlier ``positions``, which are read only from its first load through its last.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], fix: str):
        self.keys = list(keys)
        self.fix_fields = StructType.fromDDL(fix).names
        point_schema = ", ".join(
            [*(f"{key} long" for key in keys), "ts timestamp", f"fix struct<{fix}>"]
        )
        self.positions = LoadTable(spark, f"{folder}/positions", point_schema)
        self.heads = KeyedTable(
            spark,
            f"{folder}/heads",
            f"{point_schema}, first_load long, last_load long",
            keys,
        )

    @contextmanager
    def extended(self, points: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Merge a batch and yield the points that are new, were replaced or have a different predecessor.

        Each row has the current ``fix`` and ``fix_before`` and their prior values, ``old_fix`` and ``old_fix_before``.
        The DataFrame stays cached until the context exits.
        """
        keys = self.keys
        with (
            cached(
                points.select(*keys, "ts", struct(*self.fix_fields).alias("fix"))
            ) as new_points,
            cached(
                self.heads.read(before=batch_id, matching=new_points.select(*keys))
            ) as heads,
            cached(self._merged(new_points, heads)) as merged_df,
            cached(self._changed_steps(merged_df)) as changed_steps,
        ):
            self.positions.append(
                changed_steps.where("NOT fix <=> old_fix").sortWithinPartitions(*keys),
                batch_id,
            )
            load_cols = dict.fromkeys(
                ("first_load", "last_load"), lit(batch_id).cast("long")
            )
            combined_df = (
                changed_steps.withColumns(load_cols).select(*heads.columns).union(heads)
            )
            head_aggs = (
                F.max("ts"),
                max_by("fix", "ts"),
                F.min("first_load"),
                F.max("last_load"),
            )
            self.heads.upsert(
                combined_df.groupBy(*keys).agg(*head_aggs).toDF(*heads.columns),
                batch_id,
            )
            yield changed_steps

    def _merged(self, new_points: DataFrame, heads: DataFrame) -> DataFrame:
        """Merge new points with the stored points that may be adjacent to them, one row per track and timestamp."""
        keys = self.keys
        min_timestamps = new_points.groupBy(*keys).agg(F.min("ts").alias("earliest"))
        late_tracks = heads.join(min_timestamps, keys).where("earliest <= ts")
        loads_df = late_tracks.select(explode(sequence("first_load", "last_load")))
        stored_points = heads.select(*new_points.columns)
        if loads := [load for (load,) in loads_df.distinct().collect()]:
            stored_points = stored_points.union(
                joins.filter_by_keys(
                    self.positions.read_loads(loads), late_tracks.select(*keys)
                )
            )
        combined_df = new_points.unionByName(
            stored_points.withColumn("old_fix", col("fix")), allowMissingColumns=True
        )
        return combined_df.groupBy(*keys, "ts").agg(
            F.min("fix").alias("fix"), F.min("old_fix").alias("old_fix")
        )

    def _changed_steps(self, merged_df: DataFrame) -> DataFrame:
        lag_cols = {
            "fix_before": previous("fix"),
            "old_fix_before": last_non_null(col("old_fix"), before=True),
        }
        steps = (
            group_and_sort(merged_df, self.keys, ["ts"]).along(**lag_cols).own_rows()
        )
        return steps.where("NOT (fix <=> old_fix AND fix_before <=> old_fix_before)")
