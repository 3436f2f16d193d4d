"""Read the fleet's input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.types import StructType

from odograph.schemas import TABLES
from odograph.sources.files import HadoopFolder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    schema = TABLES[table_name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{table_name}.parquet")
        .select(*schema.names)
    )


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables found in ``data_dir`` as temporary views and return their names."""
    folder = HadoopFolder(spark, data_dir)
    existing_tables = [name for name in TABLES if folder.holds(f"{name}.parquet")]
    for name in existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return existing_tables


def check_schema(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` unless ``df`` matches the schema's column names, types and NOT NULL constraints.

    Spark's file readers treat every column as nullable, so NOT NULL has to be checked on the data.
    """
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes != expected_dtypes:
        raise ValueError(f"expected the columns {expected_dtypes}, got {df.dtypes}")
    required_cols = [field.name for field in schema if not field.nullable]
    invalid_df = df.where(
        " OR ".join(f"{name} IS NULL" for name in required_cols) or "false"
    )
    counts = invalid_df.agg(
        count("*"), *(count_if(isnull(name)).alias(name) for name in required_cols)
    ).first()
    if counts[0]:
        raise ValueError(
            f"null in NOT NULL columns: {[name for name in required_cols if counts[name]]}"
        )
