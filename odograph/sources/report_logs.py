"""Read and write raw receiver logs: text files with one JSON report per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    spark_partition_id,
    url_decode,
    url_encode,
    when,
)

from odograph.functions.times import parse_iso
from odograph.operators.parsing import RECORD_COLUMN, with_json_record
from odograph.schemas import LOG_RECORD
from odograph.sources.files import HadoopFolder, write_text_files

# An unpacked log's part files are named by the hash of the log name. A hidden lookup table maps hashes to names.
_UNPACKED_PART_PATTERN = r"^part\d+~(\p{XDigit}+)~(plain|escaped)\.txt$"
_LOG_NAMES_DIR = "_log_names"


def unpack_logs(lines: DataFrame, output_dir: str) -> None:
    """Write ``log_name`` and ``log_line`` rows as text files. A very large log is split across several files.

    Lines that a text reader would alter (line feed or leading byte-order mark) are percent-encoded in a separate file.
    """
    digest = sha2("log_name", 256)
    needs_escaping = col("log_line").rlike(r"\n|^\uFEFF")
    sorted_df = lines.hint("rebalance", "log_name").sortWithinPartitions(
        "log_name", needs_escaping
    )
    encoding = when(needs_escaping, "escaped").otherwise("plain")
    file_name = format_string(
        "part%d~%s~%s.txt", spark_partition_id(), digest, encoding
    )
    text = concat(
        when(needs_escaping, url_encode("log_line")).otherwise(col("log_line")),
        lit("\n"),
    )
    write_text_files(
        sorted_df.select(file_name.alias("name"), text.alias("text")), output_dir
    )
    lines.select("log_name").distinct().withColumn("digest", digest).write.parquet(
        f"{output_dir}/{_LOG_NAMES_DIR}/table"
    )


def read_log_lines(
    spark: SparkSession, log_dir: str, *, stream: bool = False
) -> DataFrame:
    """Read all log lines under a directory. ``log_name`` is the relative path, or an unpacked log's original name."""
    folder = HadoopFolder(spark, log_dir)
    reader = spark.readStream if stream else spark.read
    depth = len([part for part in folder.path.split("/") if part])
    relative_path = regexp_replace(
        "_metadata.file_path", rf"^(?:[^/]+/+){{{depth}}}", ""
    )
    path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    lines = reader.text(log_dir, lineSep="\n", recursiveFileLookup=True).select(
        path.alias("path"), "value"
    )
    if not folder.holds(_LOG_NAMES_DIR):
        return lines.toDF("log_name", "log_line")
    digest, encoding = (
        regexp_extract("path", _UNPACKED_PART_PATTERN, group) for group in (1, 2)
    )
    text = when(encoding == "escaped", url_decode("value")).otherwise(col("value"))
    joined_df = lines.withColumn("digest", digest).join(
        spark.read.parquet(folder / f"{_LOG_NAMES_DIR}/table"), "digest", "left"
    )
    return joined_df.select(
        coalesce("log_name", "path").alias("log_name"), text.alias("log_line")
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed report. Malformed lines are flagged ``damaged`` and retain their ``log_line``."""
    record = col(RECORD_COLUMN)
    reports = with_json_record(lines, "log_line", LOG_RECORD).select(
        "log_name",
        record["userId"].alias("user_id"),
        record["tripId"].alias("trip_id"),
        record["seq"].alias("seq"),
        parse_iso(record["received_at"]).alias("received_at"),
        coalesce(record["online"], lit(True)).alias("is_online"),
        record["class"].alias("report_class"),
        record["mode"].alias("fix_mode"),
        record["time"].alias("fix_time"),
        *(record[name].alias(name) for name in ("lat", "lon", "alt", "speed")),
        "log_line",
    )
    is_malformed = isnull("received_at")
    return reports.withColumns(
        {"log_line": when(is_malformed, col("log_line")), "damaged": is_malformed}
    )


def filter_valid_reports(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("NOT damaged").drop("log_line", "damaged")


def damaged_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("damaged").select("log_name", "log_line")
