"""Run detection (gaps and islands). A run is a maximal sequence of consecutive rows with equal keys.

Runs are first detected and aggregated within each block. Only these partial runs are shuffled and merged
across block boundaries, so even for a long match the work per task is bounded by the block size.
"""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit, row_number, when

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import format_match_clock
from pitchflow.operators.blocks import BLOCK_COLUMN

RUN = "run"
RUN_START = "run_start"
RUN_END = "run_end"


class Measure(NamedTuple):
    """A run-level metric: a per-row value and an aggregate function that can also merge partial results."""

    combine: Literal["sum", "min", "max"]
    value: Column | str


def count_where(condition: Column) -> Measure:
    """Return a measure that counts the rows in a run that satisfy `condition`."""
    return Measure("sum", when(condition, 1).otherwise(0))


def count_rows() -> Measure:
    """Return a measure that counts the rows in a run."""
    return Measure("sum", lit(1))


def assign_run_ids(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    keys: Sequence[str] = (),
    *,
    name: str = RUN,
    max_step: int | None = None,
    until: str | None = None,
) -> DataFrame:
    """Assign each row a 1-based run ID within its partition.

    A new run starts when any of `keys` changes, using null-safe comparison. With `max_step`, one also starts
    when `order_by` exceeds the maximum of all preceding rows by more than `max_step`. If rows are intervals,
    `until` names the end column to take that maximum from. The caller must keep partitions small.
    """
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    is_run_start = row_number().over(window) == 1
    for key in keys:
        is_run_start |= ~lag(key).over(window).eqNullSafe(col(key))
    if max_step is not None:
        preceding_max = F.max(until or order_by).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_run_start |= col(order_by) - preceding_max > max_step
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn("_begins", is_run_start)
    return flagged.withColumn(name, count_if("_begins").over(cumulative_window)).drop(
        "_begins"
    )


def merge_runs(
    partial_runs: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    max_step: int | None = None,
) -> DataFrame:
    """Merge adjacent partial runs. Each must have `run_start`, `run_end` and the measure columns."""
    aggregates = {RUN_START: "min", RUN_END: "max"} | {
        name: measure.combine for name, measure in measures.items()
    }
    return (
        assign_run_ids(
            partial_runs,
            partition_by,
            RUN_START,
            keys,
            max_step=max_step,
            until=RUN_END,
        )
        .groupBy(*partition_by, RUN, *keys)
        .agg(
            *(
                expr(f"{agg_name}({name}) AS {name}")
                for name, agg_name in aggregates.items()
            )
        )
    )


def aggregate_runs(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Column,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    max_step: int | None = None,
) -> DataFrame:
    """Return one row per run, with its ID in `run`, its first and last `order_by` values and its measures.

    `df` must have a block column that is non-decreasing in `order_by` order.
    """
    return merge_runs(
        aggregate_partial_runs(df, partition_by, order_by, keys, measures, max_step),
        partition_by,
        keys,
        measures,
        max_step,
    )


def aggregate_partial_runs(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Column,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    max_step: int | None = None,
) -> DataFrame:
    """Aggregate runs within each block independently, producing partial runs for `merge_runs`."""
    single_row_runs = df.select(
        *partition_by,
        BLOCK_COLUMN,
        *keys,
        order_by.alias(RUN_START),
        order_by.alias(RUN_END),
        *(_as_column(measure.value).alias(name) for name, measure in measures.items()),
    )
    return merge_runs(
        single_row_runs, [*partition_by, BLOCK_COLUMN], keys, measures, max_step
    )


def number_runs(partition_by: Sequence[str]) -> Column:
    """Number the runs within each partition, ordered by start frame."""
    return row_number().over(Window.partitionBy(*partition_by).orderBy("start_frame"))


def running_clock(partition_by: Sequence[str], config: Config = DEFAULT) -> Column:
    """Return the cumulative duration of the partition's runs, including the current run, as `MM:SS`."""
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy("start_frame")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return format_match_clock(F.sum("num_frames").over(cumulative_window), config)


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
