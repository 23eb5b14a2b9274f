"""Fixtures for the corpus operators."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pitchflow.llm.queries import PIECE_MODEL
from pitchflow.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> Vocabulary:
    return Vocabulary.load(spark, PIECE_MODEL)
