"""Test every catalog query on sample, edge-case and empty tables, comparing results with DuckDB reference SQL."""

import ast
import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

import odograph
from odograph.operators.ordering import SLICE_ROWS_SETTING
from odograph.plans import catalog
from tests import awkward_fleet
from tests.comparison import assert_dataframes_equal, sql_result

QUERIES = catalog.queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SETTINGS = {
    "given": {},
    "awkward": {
        SLICE_ROWS_SETTING: "90",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}
# Fail on any join without a condition, including in intermediate jobs that don't appear in the query's final plan.
NO_IMPLICIT_CROSS_JOINS = {"spark.sql.crossJoin.enabled": "false"}
FORBIDDEN_CALLS = {"crossJoin", "udf", "udtf", "rdd", "localCheckpoint", "toPandas"}


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = awkward_fleet.write(tmp_path_factory.mktemp("empty"), empty=True)
    return {"given": f"{data_root}/sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently in separate sessions, since a single query leaves most cores idle."""

    def run_query(dataset: str, name: str) -> tuple[DataFrame, pa.Table]:
        session = spark.newSession()
        for setting in (SETTINGS[dataset] | NO_IMPLICIT_CROSS_JOINS).items():
            session.conf.set(*setting)
        result = QUERIES[name](session, folders[dataset])
        return result, result.toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = dict.fromkeys((params["tables"], params["name"]) for params in selected)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_query_matches_reference_sql(outcomes, folders, tables, name):
    _, rows = outcomes[tables, name].result()
    assert len(rows) > 0
    assert_dataframes_equal(rows, sql_result(folders[tables], STATEMENTS[name]))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward"])
def test_query_plan_has_no_cross_join_or_python_udf(outcomes, tables, name, capsys):
    result, rows = outcomes[tables, name].result()
    result.explain()
    plan = capsys.readouterr().out
    assert len(rows) > 0
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


def test_source_code_has_no_forbidden_spark_calls():
    for source_file in Path(odograph.__file__).parent.rglob("*.py"):
        attributes = {
            node.attr
            for node in ast.walk(ast.parse(source_file.read_text()))
            if isinstance(node, ast.Attribute)
        }
        assert not attributes & FORBIDDEN_CALLS, source_file


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_returns_no_rows_for_empty_input(outcomes, tables, name):
    _, rows = outcomes[tables, name].result()
    assert len(rows) == 0


@pytest.mark.parametrize(
    "name",
    [
        "trip_lines_view",
        "step_distances",
        "trip_summary",
        "trip_stops",
        "clean_reports",
    ],
)
def test_query_shuffles_once_and_prunes_unused_columns(spark, data_root, name, capsys):
    QUERIES[name](spark, f"{data_root}/sf0.1").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("Arguments: hashpartitioning") == 1
    assert "updated_at" not in plan
    assert "is_online" not in plan
