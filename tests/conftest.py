"""Shared Spark session and dataset fixtures. ``TEST_DATA_DIR`` points to the sample tables."""

import os

import pytest

from blotter.session import build_session, temporary_settings
from blotter.sources.catalog import create_scratch_database
from blotter.sources.tables import SCHEMAS, table_path
from tests.awkward import EDGE_CASE_TABLES
from tests.support import connect_duckdb

# A time zone with daylight saving exposes results that depend on the session or JVM time zone.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.session.timeZone": TIME_ZONE,
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("TZ", TIME_ZONE)
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database(spark):
    return create_scratch_database(spark, "test")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcasting so that joins are planned as they are for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles span many tasks, like large ones."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    return _derive_dataset(
        data_dir, tmp_path_factory.mktemp("awkward"), EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    empty_queries = {name: f"SELECT * FROM {name} WHERE false" for name in SCHEMAS}
    return _derive_dataset(small_dir, tmp_path_factory.mktemp("empty"), empty_queries)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _derive_dataset(source_dir: str, output_dir, table_queries: dict[str, str]) -> str:
    connection = connect_duckdb(source_dir)
    for name in SCHEMAS:
        connection.sql(table_queries[name]).to_parquet(table_path(output_dir, name))
    return str(output_dir)
