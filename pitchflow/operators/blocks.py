"""Partition matches into time blocks, so that no task has to sort a whole match.

Rows are shuffled once by match and block. Any later window or aggregation whose keys include both
columns reuses that partitioning. For operations that need a lookback, the rows just before each block
are replicated into it.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import MICROS_PER_SECOND, bucket_index
from pitchflow.session import get_fixed_partition_count, is_local
from pitchflow.sources.fields import text_literal

BLOCK_COLUMN = "_block"


def frame_block(config: Config = DEFAULT) -> Column:
    """Return the block id for a row's `frame_id`."""
    return bucket_index(col("frame_id"), config.block_frames)


def time_block(timestamp_col: str, config: Config = DEFAULT) -> Column:
    """Return the block id for a timestamp column."""
    return bucket_index(
        unix_micros(timestamp_col), config.block_seconds * MICROS_PER_SECOND
    )


def overlapping_blocks(
    position: Column, block_size: int, lookback: Column | int
) -> Column:
    """Explode a row into its own block and each later block that starts within `lookback` of it."""
    return explode(
        sequence(
            bucket_index(position, block_size),
            bucket_index(position + lookback, block_size),
        )
    )


def size_block_partitions(positions: DataFrame, config: Config = DEFAULT) -> Config:
    """Return `config` with `block_partitions` sized by counting `positions`, unless it is already set.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. Positions
    expand tenfold after the shuffle, so tasks sized that way would spill in every sort.
    """
    if config.block_partitions:
        return config
    return replace(
        config,
        block_partitions=_estimate_num_partitions(positions, positions.count(), config),
    )


def size_partitions_by_match(positions: DataFrame, config: Config = DEFAULT) -> Config:
    """Size partitions like `size_block_partitions`, for jobs that write one file per block.

    Matches that fill at most half a task are not split, because writing and opening an extra file costs more
    than processing their rows. Only the ids of long matches, at most two per task, are embedded in the query plan.
    """
    match_counts = positions.groupBy("match_id").count()
    long_match_id = when(col("count") > config.task_rows // 2, col("match_id"))
    n_rows, long_matches = match_counts.agg(
        F.sum("count"), collect_list(long_match_id)
    ).first()
    n_partitions = config.block_partitions or _estimate_num_partitions(
        positions, n_rows or 0, config
    )
    return replace(
        config, block_partitions=n_partitions, long_matches=tuple(sorted(long_matches))
    )


def deal_blocks(rows: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Repartition by match and block. `rows` must already have the block column."""
    partition_count_args = [config.block_partitions] if config.block_partitions else []
    return rows.repartition(*partition_count_args, "match_id", BLOCK_COLUMN)


def split_into_blocks(
    rows: DataFrame, config: Config = DEFAULT, lookback: int = 0
) -> DataFrame:
    """Partition rows by match and frame block, replicating the preceding `lookback` frames into each block."""
    block_id = _partition_block_id(config)
    if lookback:
        block_id = explode(sequence(block_id, _partition_block_id(config, lookback)))
    return deal_blocks(rows.withColumn(BLOCK_COLUMN, block_id), config)


def ensure_block_partitioning(rows: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Partition `rows` into frame blocks, skipping the shuffle if they already have the block column."""
    return rows if BLOCK_COLUMN in rows.columns else split_into_blocks(rows, config)


def per_frame_window() -> WindowSpec:
    """Return a window over all rows of a frame, for block-partitioned data."""
    return Window.partitionBy("frame_id", "match_id", BLOCK_COLUMN)


def cluster_by_match(rows: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Cluster rows for writing to a match-partitioned table: one file per match, or per block for frame rows.

    On a cluster, Spark sizes the write tasks for frame rows by data volume. Otherwise the partition count is
    explicit, because adaptive coalescing ignores the fixed cost of opening each file. Partitioning on a hash
    prevents Spark from reusing a coalesced shuffle by match.
    """
    block_cols = [_partition_block_id(config)] if "frame_id" in rows.columns else []
    cluster_key = xxhash64("match_id", *block_cols)
    if not block_cols or is_local(rows.sparkSession):
        return rows.repartition(
            get_fixed_partition_count(rows.sparkSession), cluster_key
        )
    return (
        rows.withColumn("_cluster", cluster_key)
        .hint("rebalance", "_cluster")
        .drop("_cluster")
    )


def _estimate_num_partitions(positions: DataFrame, n_rows: int, config: Config) -> int:
    parallelism = positions.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / config.task_rows / parallelism), 1) * parallelism


def _is_match_split(config: Config) -> Column:
    """Return whether a row's match is split into blocks. Always true for a null `match_id`."""
    match_ids_sql = ", ".join(map(text_literal, config.long_matches or [None]))
    return expr(f"match_id IS NULL OR match_id IN ({match_ids_sql})")


def _partition_block_id(config: Config, frame_offset: int = 0) -> Column:
    """Return the block id for `frame_id + frame_offset`, or 0 if the match is not split."""
    block_id = (
        bucket_index(col("frame_id") + frame_offset, config.block_frames)
        if frame_offset
        else frame_block(config)
    )
    return (
        block_id
        if config.long_matches is None
        else when(_is_match_split(config), block_id).otherwise(0)
    )
