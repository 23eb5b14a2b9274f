"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pitchflow import build_session
from pitchflow.operators.gold import stages_from_positions
from pitchflow.session import materialize
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def season(spark: SparkSession, data_root: Path) -> Dataset:
    """Return the largest dataset, which has enough data to train the models."""
    return Dataset(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def season_stages(season: Dataset) -> DataFrame:
    return materialize(stages_from_positions(season.positions, season.matches))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
