"""Top-k selection, and row numbering that stays distributed for skewed groups and heavily duplicated rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from pitchflow.operators.blocks import BLOCK_COLUMN

DUPLICATE_COUNT = "_copies"
DUPLICATE_INDEX = "_copy"

_DUPLICATES_PER_CHUNK = 10_000


def sort_and_limit(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None = None
) -> DataFrame:
    """Sort rows for display. With a limit, each task keeps only its local top rows."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows overall or per group, with their 1-based rank in `place`.

    In both cases Spark limits each input partition to `k` rows per group before the shuffle.
    """
    if not per:
        df = sort_and_limit(df, order_by, k)
    rank_window = Window.partitionBy(*per or [lit(0)]).orderBy(*order_by)
    return df.select(F.row_number().over(rank_window).alias("place"), "*").filter(
        col("place") <= k
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one row with a duplicate count. Rows are pre-aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias(DUPLICATE_COUNT))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Invert `collapse_duplicates`, adding a 0-based duplicate index. Large counts are repartitioned in chunks."""
    last_index = f"{DUPLICATE_COUNT} - 1"
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {last_index}, {_DUPLICATES_PER_CHUNK})) AS _chunk"
    )
    return chunks.repartition(*chunks.columns).selectExpr(
        f"* EXCEPT ({DUPLICATE_COUNT}, _chunk)",
        f"explode(sequence(_chunk, least(_chunk + {_DUPLICATES_PER_CHUNK - 1}, {last_index}))) AS {DUPLICATE_INDEX}",
    )


def exclusive_prefix_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum `value` over the preceding rows of the partition, returning 0 for the first row."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def compute_block_offsets(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Compute each block's `_offset`: the number of rows in the preceding blocks of its partition."""
    block_sizes = df.groupBy(*partition_by, BLOCK_COLUMN).agg(count("*").alias("_size"))
    return block_sizes.select(
        *partition_by,
        BLOCK_COLUMN,
        exclusive_prefix_sum("_size", partition_by, [BLOCK_COLUMN]).alias("_offset"),
    )


def add_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    name: str,
) -> DataFrame:
    """Prepend a column of per-partition row numbers. Identical rows get consecutive numbers.

    `block` must be non-null and non-decreasing in `order_by` order. Each block is numbered independently,
    then offset by the row count of the preceding blocks.
    """
    collapsed = collapse_duplicates(df).withColumn(BLOCK_COLUMN, block)
    block_offsets = compute_block_offsets(
        df.withColumn(BLOCK_COLUMN, block), partition_by
    )
    with_local_offsets = collapsed.withColumn(
        "_before",
        exclusive_prefix_sum(DUPLICATE_COUNT, [*partition_by, BLOCK_COLUMN], order_by),
    )
    row_number = col("_offset") + col("_before") + col(DUPLICATE_INDEX) + 1
    return expand_duplicates(
        with_local_offsets.join(
            block_offsets.hint("merge"), [*partition_by, BLOCK_COLUMN]
        )
    ).select(row_number.cast("int").alias(name), *df.columns)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_columns`. Older rows are dropped before the shuffle."""
    newest_first = [desc(column) for column in version_columns]
    return top_k(df, newest_first, 1, per=keys).drop("place")
