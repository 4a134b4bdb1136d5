"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.operators.ordered import MIN_SLICE_ROWS_SETTING
from millrace.session import build_session
from millrace.sources.files import Location
from millrace.streaming.job import Job
from tests.awkward import write_edge_case_tables

OUTCOMES_KEY = pytest.StashKey[dict]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with cross joins disabled and a non-UTC time zone that must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("millrace tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """A data directory of realistic tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """A data directory with enough rows for statistical assertions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A data directory of small edge-case tables with ties, nulls and malformed messages."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the realistic and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def sliced(spark):
    """Lower the row threshold for splitting keys, so that tests cover the skew-handling plans."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def shared_by_uri(monkeypatch, tmp_path):
    """Use a ``file:///`` URI instead of a plain path for the shared directory."""
    monkeypatch.setattr(
        "millrace.session.shared_folder", lambda _: f"file://{tmp_path}/shared"
    )


@pytest.fixture
def as_cluster(spark, monkeypatch):
    """Patch the master URL to simulate a cluster. Python tasks do run in separate processes."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.example:7077")


@pytest.fixture
def job(spark, tmp_path):
    """A job with fresh target and state directories."""
    return Job(spark, f"{tmp_path}/target", f"{tmp_path}/state")


@pytest.fixture
def folder(spark, tmp_path):
    """A path that doesn't exist yet."""
    return Location(spark, f"{tmp_path}/folder")


@pytest.fixture
def side_by_side(request):
    """Run a check concurrently for all selected cases of a parametrized test.

    A small Spark job spends most of its time in query planning, which uses one core. The first
    case runs all cases with its own fixtures, and each case then reports its own result.
    """
    futures = request.config.stash.setdefault(OUTCOMES_KEY, {})

    def run(check):
        if request.node not in futures:
            with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        futures[item] = pool.submit(check, **item.callspec.params)
        futures.pop(request.node).result()

    return run
