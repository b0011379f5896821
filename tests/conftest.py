from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelmart.session import build_session
from parcelmart.sources.database import Database
from tests.awkward import edge_case_records
from tests.records import SCHEMAS, write_extracts

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={temp_dir}"
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.sql.shuffle.partitions": "8",
        "spark.parcelmart.buckets": "3",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("parcelmart tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, data_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory containing the smallest sample extracts plus the edge-case records."""
    source_dir = tmp_path_factory.mktemp("awkward")
    for table in SCHEMAS:
        (source_dir / f"{table}.parquet").mkdir()
        shutil.copyfile(
            data_dir / "sf0.001" / f"{table}.parquet",
            source_dir / f"{table}.parquet" / "sample.parquet",
        )
    return write_extracts(spark, source_dir, edge_case_records()).folder


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(spark, tmp_path_factory.mktemp("empty"), []).folder


@pytest.fixture
def report(spark: SparkSession, tmp_path: Path):
    """Return a function that runs a report on extracts containing only the given records."""
    return lambda report_fn, records: report_fn(
        spark, write_extracts(spark, tmp_path, records).folder
    )


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database embedded in Spark's JVM. It starts no server and opens no port."""
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
