from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_edge_case_rows, copy_tables_with_rows
from tillhouse.session import create_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Collected timestamps use the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = create_session("tillhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_data(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the smallest sample tables with synthetic edge-case rows added to each."""
    data_dir = tmp_path_factory.mktemp("mixed")
    copy_tables_with_rows(
        data_root / "sf0.001", data_dir, generate_edge_case_rows(seed=7, size=300)
    )
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
