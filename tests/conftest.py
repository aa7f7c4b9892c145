"""Shared fixtures for the Spark session and the input datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from beltline.session import build_session
from beltline.sources.lake import Destination
from tests.awkward_tables import generate_edge_case_tables
from tests.support import IncrementalSource, World


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # ``track_row_counts`` reads metrics of completed stages; Spark retains only 1000 by default.
        "spark.ui.retainedStages": "100000",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("beltline tests", os.cpu_count(), spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Callable[[str], World]:
    """Return a loader for the sample tables at a given scale factor, such as ``sf0.001``."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: World(spark, Path(data_dir) / scale)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> World:
    """Return small synthetic tables with a high density of edge cases."""
    return World.write(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def world(
    request: pytest.FixtureRequest, sample: Callable[[str], World], awkward: World
) -> World:
    return sample("sf0.001") if request.param == "sample" else awkward


@pytest.fixture
def world_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., World]:
    """Return a factory that writes rows passed by table name, leaving the other tables empty."""
    return lambda **tables: World.write(
        spark, tmp_path_factory.mktemp("tables"), tables
    )


@pytest.fixture
def destination(spark: SparkSession, tmp_path: Path) -> Destination:
    return Destination(spark, f"test_{uuid4().hex[:8]}", str(tmp_path / "job"))


@pytest.fixture
def feed(spark: SparkSession, tmp_path: Path) -> IncrementalSource:
    return IncrementalSource(spark, tmp_path / "feed")
