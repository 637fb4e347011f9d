from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerloom.session import build_session
from ledgerloom.sources.warehouse import Warehouse
from tests.chain import write_tables
from tests.comparing import disable_broadcast_joins
from tests.rough import generate_fuzzed_tables


def get_test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Use a time zone far from UTC to expose date logic that depends on the session time zone.
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> str:
    """Return the path of a warehouse with a few thousand ledger rows and realistic data quality issues."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_root() -> str:
    """Return the path of a warehouse large enough to test sketch estimates and model training."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def rough_root(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small fuzzed warehouse made up mostly of edge cases and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_fuzzed_tables(seed=1)
    )


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    disable_broadcast_joins(monkeypatch)


@pytest.fixture
def warehouse(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from rows keyed by table name; omitted tables are empty."""
    return lambda **rows: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("store"), **rows)
    )


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return a warehouse with no tables."""
    return Warehouse(spark, str(tmp_path / "target"))
