"""Results have no missing or duplicate rows when every task fails once after producing its output."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from odograph.operators.ordering import with_global_row_number
from odograph.sources.files import write_text_files
from odograph.sources.loads import LoadTable
from tests.comparison import assert_rows_equal


def inject_transient_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_row_numbering_and_append_are_idempotent_on_task_retry(
    spark, tmp_path, slice_at
):
    slice_at(30)
    numbered_df = with_global_row_number(
        inject_transient_failure(spark.range(100)), ["id"], "number"
    )
    loaded_df = LoadTable(spark, str(tmp_path), numbered_df.schema).append(
        inject_transient_failure(numbered_df)
    )
    assert_rows_equal(loaded_df, [(n + 1, n) for n in range(100)])


def test_write_text_files_is_idempotent_on_task_retry(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    chunks_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "string(id div 4000) AS name", "'piece ' AS text"
    )
    assert write_text_files(inject_transient_failure(chunks_df), str(tmp_path)) == 10
    assert_rows_equal(
        spark.read.text(str(tmp_path), wholetext=True), [("piece " * 4000,)] * 10
    )
