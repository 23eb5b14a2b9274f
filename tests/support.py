"""Test helpers for comparing Spark and DuckDB results and injecting job failures."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from pitchflow import cli
from pitchflow.queries.sql import sql_for
from pitchflow.sources.warehouse import Warehouse


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
        )
    return connection


def run_reference_query(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql_for(query_name)).to_arrow_table()


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as plain dictionaries, with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because they can vary with summation order.
    """
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in tables
    )
    assert actual_schema == expected_schema, set(actual_schema) ^ set(expected_schema)
    actual_rows, expected_rows = (
        _sort_rows(tuple(row.values()) for row in table.to_pylist()) for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "nested" if pa.types.is_nested(data_type) else str(data_type)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or isinstance(value, list | dict):
            return (0,)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted or type(got) is not type(wanted):
        return got == wanted
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and _is_close(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return isinstance(got, float) and math.isclose(
        got, wanted, rel_tol=1e-10, abs_tol=1e-10
    )


def run_in_background(
    request: pytest.FixtureRequest, compute: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future]]:
    """Submit `compute(name)` to a thread pool for each selected test in the module parametrized by `name`.

    On small datasets Spark's query planning dominates the runtime, so several queries run concurrently.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compute, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


@contextmanager
def stopping(method: str, table: str, *, after: bool = False) -> Iterator[None]:
    """Inject a failure into a `Warehouse` method for `table` and assert that the enclosed job fails with it.

    The failure is raised just before the method runs, or just after it if `after` is true.
    """
    original_method = getattr(Warehouse, method)

    def inject_failure(
        warehouse: Warehouse, name: str, *args: object, **kwargs: object
    ) -> object:
        if name != table:
            return original_method(warehouse, name, *args, **kwargs)
        if after:
            original_method(warehouse, name, *args, **kwargs)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(Warehouse, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_job(warehouse: Warehouse, *cli_args: str) -> None:
    """Run a job through the CLI using the test Spark session."""
    with mock.patch.object(cli, "build_session", return_value=warehouse.spark):
        cli.main([*cli_args, warehouse.root, "--namespace", warehouse.namespace])


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with an empty catalog namespace to simulate a new process."""
    return Warehouse(warehouse.spark, warehouse.root, f"test_{uuid.uuid4().hex}")


def list_data_files(warehouse: Warehouse, table: str, match_id: str) -> set[Path]:
    """Return the Parquet files in a match's partition. Every write generates new file names."""
    data_files = set(
        Path(
            warehouse.folder(table, f"match_id={match_id}").removeprefix("file:")
        ).glob("*.parquet")
    )
    assert data_files
    return data_files
