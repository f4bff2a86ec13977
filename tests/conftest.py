"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from matchlake.operators.groups import GROUP_ROWS_SETTING, SOLVER_ROWS_SETTING
from matchlake.session import build_session
from matchlake.sources.warehouse import BUCKET_BYTES_SETTING, Warehouse
from tests.awkward_data import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving to expose accidental dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Thousands of generated classes overflow the default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
    }
    session = build_session("matchlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_tasks(spark):
    """Lower the per-task row limits so that hot keys are split even in small test data."""
    for setting in (GROUP_ROWS_SETTING, SOLVER_ROWS_SETTING):
        spark.conf.set(setting, "16")
    yield
    for setting in (GROUP_ROWS_SETTING, SOLVER_ROWS_SETTING):
        spark.conf.unset(setting)


@pytest.fixture(params=["whole groups", "split groups"])
def any_task_size(request):
    """Run a test both with and without splitting of large groups."""
    if request.param == "split groups":
        request.getfixturevalue("small_tasks")


@pytest.fixture
def small_buckets(spark):
    """Lower the bucket size so that tables of a few kilobytes are split into buckets."""
    spark.conf.set(BUCKET_BYTES_SETTING, "2000")
    yield
    spark.conf.unset(BUCKET_BYTES_SETTING)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
