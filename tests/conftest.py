import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from odograph.operators.ordering import SLICE_ROWS_SETTING
from odograph.session import build_session, temporary_settings
from odograph.sources.loads import LoadTable
from tests import awkward_fleet

pytest.register_assert_rewrite("tests.comparison")

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler, whose overhead does not pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_fleet.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["given", "awkward"])
def any_data_dir(
    request: pytest.FixtureRequest, data_root: str, awkward_dir: str
) -> str:
    return f"{data_root}/sf0.001" if request.param == "given" else awkward_dir


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: str(value)})
        )


@pytest.fixture
def crash_once(monkeypatch: pytest.MonkeyPatch) -> Iterator:
    """Inject a single failure just before or just after a table commits the given load."""
    pending_failures = []
    original_adopt = LoadTable.adopt

    def adopt_with_failure(table: LoadTable, source: str, load_id: int) -> None:
        for phase in ("before", "after"):
            if (
                failure := (phase, table.folder.path.rpartition("/")[2], load_id)
            ) in pending_failures:
                pending_failures.remove(failure)
                raise OSError("a crash made up for the test")
            if phase == "before":
                original_adopt(table, source, load_id)

    monkeypatch.setattr(LoadTable, "adopt", adopt_with_failure)
    yield lambda phase, table_name, load_id: pending_failures.append(
        (phase, table_name, load_id)
    )
    assert pending_failures == []


@pytest.fixture(params=["whole", "sliced"])
def slice_at(request: pytest.FixtureRequest, configure):
    """Run a test twice. In the sliced run, the returned function sets the row threshold for oversized groups."""

    def set_slice_threshold(max_rows: int) -> None:
        if request.param == "sliced":
            configure(SLICE_ROWS_SETTING, max_rows)

    return set_slice_threshold
