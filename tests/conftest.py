import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from starsift.operators import joins, terms
from starsift.session import create_session, using
from starsift.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        # Retry a failed task once, to mimic a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Deliberately not UTC, to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = create_session("tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset, with hand-written edge cases and a few heavily skewed keys."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:

        def set_conf(name: str, value: str) -> None:
            stack.enter_context(using(spark, {name: value}))

        yield set_conf


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs: disable broadcasts and partition coalescing, salt frequent keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(terms, "MAX_INLINE_TERMS", 0)
    monkeypatch.setattr(terms, "MAX_BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with the query plans for both small and large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
