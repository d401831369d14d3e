"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import configured, read_table_records, write_table
from visitcast.session import build_session
from visitcast.sources.schemas import SCHEMAS_BY_TABLE


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(
    spark: SparkSession, tiny_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of empty tables. Only `model_terms` is populated, because scoring requires stored models."""
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS_BY_TABLE:
        write_table(
            output_dir,
            name,
            read_table_records(tiny_dir, name) if name == "model_terms" else [],
        )
    return output_dir


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling broadcast joins and partition coalescing, and using small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with configured(spark, settings):
        yield
