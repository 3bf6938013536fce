"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from wardledger.plans.warehouse import Warehouse
from wardledger.session import build_session
from wardledger.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return input directories for sample data at three scale factors, small edge-case tables and empty tables."""
    if not (sample_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return {
        "small": f"{sample_root}/sf0.001",
        "sample": f"{sample_root}/sf0.01",
        "large": f"{sample_root}/sf0.1",
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir
