import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from sheetpanel.cli import discover_jobs
from sheetpanel.session import build_session
from sheetpanel.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.samples import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so detailed plan descriptions and full JIT optimization never pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/London",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic tables covering a few dozen publishers."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return a directory of realistic tables with enough regions to evaluate a model."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return a directory of small tables in which every edge case occurs frequently."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    """Run a test on the sample tables with small-input query plans, then on the messy tables with large-input plans."""
    if request.param == "messy_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch, set_for_test) -> None:
    """Force large-input plans: disable up-front scan repartitioning and broadcasts that grow with the data."""
    monkeypatch.setattr("sheetpanel.sources.tables.MAX_SPREAD", 1)
    monkeypatch.setattr("sheetpanel.operators.groups.MAX_BROADCAST_BYTES", -1)
    set_for_test("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def run(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a function that runs a job by name, given the rows of its input tables."""
    return lambda name, **tables: discover_jobs()[name](
        spark, write_tables(tmp_path_factory.mktemp(name), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_for_test(spark, request) -> Callable[[str, str], None]:
    """Return a function that overrides a Spark config value until the test ends."""

    def set_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return set_conf
