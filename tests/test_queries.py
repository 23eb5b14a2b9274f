"""Tests that compare the built-in queries with their reference SQL on the sample data."""

import json
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from pitchflow.queries.catalog import all_queries
from pitchflow.queries.sql import statements
from tests.support import connect_duckdb, run_in_background

QUERIES = all_queries()


@pytest.fixture(scope="module")
def sample(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, sample: Path
) -> Iterator[dict[str, Future]]:
    yield from run_in_background(
        request, lambda name: QUERIES[name](spark, str(sample)).toArrow()
    )


@pytest.mark.parametrize("name", ["tracking_field_coverage"])
def test_field_coverage_matches_non_null_counts_in_source_json(name, results, sample):
    expected_counts = Counter()
    for json_text in (
        pq.read_table(sample / "tracking_lines.parquet")["json_text"]
        .drop_null()
        .to_pylist()
    ):
        try:
            record = json.loads(json_text)
        except ValueError:
            continue
        for entry in record.pop("frames", None) or []:
            fields = {
                f"{section}.{key}": value
                for section in ("FrameSet", "Frame")
                for key, value in entry[section].items()
            }
            expected_counts.update(
                {path: value is not None for path, value in (record | fields).items()}
            )
    assert {
        row["field_path"]: row["n_source"] for row in results[name].result().to_pylist()
    } == expected_counts
