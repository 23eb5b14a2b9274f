"""Run vectorized functions on the executors over size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from pitchflow.llm.rows import get_unused_column_name
from pitchflow.shipping import ship_package

SLICE_SIZE = 4 * 1024 * 1024


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of at most `size` bytes (elements for list arrays). An oversized value gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, start_offset + size, "right"))
        )
        yield slice(start, stop)
        start = stop


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., dict[str, pa.Array | np.ndarray]],
    schema: str,
    *input_cols: Column | str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `input_cols` in an Arrow UDF.

    `compute` returns arrays keyed by column name. The slice `size` is measured on the first input column.
    Only the input columns are transferred from the JVM.
    """
    ship_package(df.sparkSession)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0], size):
                yield pa.record_batch(
                    compute(*(column[row_slice] for column in columns))
                ).to_struct_array()

    # Mark the UDF as nondeterministic, or Spark evaluates it a second time for a filter on its result.
    compute_udf = arrow_udf(_with_memory_release(evaluate), schema).asNondeterministic()
    result_col = get_unused_column_name(df)
    df = df.withColumn(result_col, compute_udf(struct(*input_cols)))
    return df.withColumns(
        {name: col(result_col)[name] for name in df.schema[result_col].dataType.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(_with_memory_release(func), schema)


def release_memory() -> None:
    """Return memory freed by Arrow, NumPy and other native code to the operating system.

    Spark reuses idle Python workers for later tasks, and each would otherwise retain its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices limited by the byte size of the `text` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size):
            yield batch[row_slice]


def _with_memory_release(
    func: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap `func` to call `release_memory` after it finishes and its arrays have been freed."""

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        release_memory()

    return wrapper
