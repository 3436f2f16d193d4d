"""Replay a historical table through a streaming job, for backfills or test runs."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from odograph.sources.files import HadoopFolder
from odograph.sources.loads import LoadTable
from odograph.workspace import generate_temp_path

# Small row groups let a load be read by more tasks than wrote it.
_ROW_GROUP_BYTES = 4 << 20


def replay(
    df: DataFrame, order_column: Column, target: LoadTable, num_loads: int = 3
) -> Iterator[int]:
    """Append ``df`` to ``target`` in roughly equal loads by ascending ``order_column``, yielding after each.

    Running the job at every yield also stops and resumes it between loads.
    """
    positioned_df = df.withColumn("_position", order_column.cast("double"))
    bounds = positioned_df.approxQuantile(
        "_position", [i / num_loads for i in range(1, num_loads)], 0.01
    )
    partition_id = sum(
        ((col("_position") > bound).cast("int") for bound in bounds), lit(0)
    )
    staging_dir = HadoopFolder(
        df.sparkSession, generate_temp_path(df.sparkSession, "replay")
    )
    writer = positioned_df.select(
        *target.schema.names, partition_id.alias("part")
    ).write
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy("part").parquet(
        staging_dir.path
    )
    for load_index in range(num_loads):
        if staging_dir.holds(f"part={load_index}"):
            target.adopt(staging_dir / f"part={load_index}", target.next_load())
        yield load_index
