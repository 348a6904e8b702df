import decimal
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from orderloom.algorithms.skew import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING
from orderloom.session import CHECKPOINT_SETTING, build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import Tables, write_tables
from tests.support.wire import DECIMAL_CONTEXT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        # The test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Results are defined in UTC. Use another zone to catch session time zone dependencies.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def exact_decimals():
    with decimal.localcontext(DECIMAL_CONTEXT):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary(data_root):
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return tables of synthetic edge-case rows, written as two files per table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = make_edge_case_tables()
    for file_index in (0, 1):
        write_tables(
            data_dir, **{name: rows[file_index::2] for name, rows in tables.items()}
        )
    return Tables(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to the test's input tables and returns their directory."""
    return lambda **tables: write_tables(tmp_path / "input", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def side_by_side(request):
    """Run all selected cases of a parametrized test concurrently when its first case runs.

    Small Spark jobs spend most of their time in query planning, which leaves other cores idle.
    """
    futures = {}

    def get_result(test, run_case, name):
        if test not in futures:
            cases = [item for item in request.session.items if item.function is test]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(
                5, initializer=decimal.setcontext, initargs=[DECIMAL_CONTEXT]
            ) as pool:
                futures[test] = {
                    case_name: pool.submit(run_case, case_name) for case_name in names
                }
        return futures[test].pop(name).result()

    return get_result


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_huge(configured):
    """Force large-table code paths on small tables: split hot keys and disable broadcast joins."""
    settings = {
        SLICE_ROWS_SETTING: 2,
        BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(settings):
        yield
