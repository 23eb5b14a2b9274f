"""Logs of earlier micro-batches, used to recompute results affected by late-arriving rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from pitchflow.operators.blocks import BLOCK_COLUMN, cluster_by_match
from pitchflow.operators.lookups import broadcast_if_small
from pitchflow.operators.runs import RUN
from pitchflow.sources.warehouse import MATCH_PARTITION_COLUMNS, Warehouse
from pitchflow.streaming.runner import (
    BATCH_COLUMN,
    LOG_BLOCK_COLUMN,
    SEGMENT_ROWS,
    merge_batch,
)

# Maximum number of log partitions rewritten per batch: enough for a full match day of concurrent matches.
MAX_REWRITTEN_PARTITIONS = 32


@dataclass(frozen=True)
class BatchLog:
    """A log of the rows from all batches, tagged with `batch_id` and queryable by the key columns `by`.

    A batch with few keys, typical of a live feed, is merged into the table `name`, which is partitioned by key and
    stays compacted over any number of batches. With many keys, the small-file overhead would dominate, so the
    batch is instead written once, as is, under `_batches`, and `<name>_index` maps keys to files.
    """

    warehouse: Warehouse
    name: str
    by: Sequence[str]
    schema: StructType

    @property
    def index(self) -> str:
        """The name of the index table that maps keys to files under `_batches`."""
        return f"{self.name}_index"

    def read(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching `keys`, skipping files that contain none of them."""
        df = self._read_files([])
        if self.warehouse.has(self.index):
            lookup_keys = broadcast_if_small(keys.select(*self.by))
            index_entries = self.warehouse.read(self.index).join(
                lookup_keys, list(self.by), "left_semi"
            )
            files = (
                index_entries.select("file").distinct().toArrow()["file"].to_pylist()
            )
            df = self._read_files(files).join(lookup_keys, list(self.by), "left_semi")
        if self.warehouse.has(self.name):
            df = df.unionByName(self.warehouse.read_matches(self.name, keys, self.by))
        return df

    def keys_of(self, matches: DataFrame) -> DataFrame:
        """Return the distinct keys logged for the given matches."""
        keys = self._read_files([]).select(*self.by)
        if self.warehouse.has(self.index):
            keys = (
                self.warehouse.read(self.index)
                .join(matches, "match_id", "left_semi")
                .select(*self.by)
            )
        if self.warehouse.has(self.name):
            keys = keys.union(
                self.warehouse.read_matches(self.name, matches).select(*self.by)
            )
        return keys.distinct()

    def put_files(self, df: DataFrame) -> None:
        """Write a batch to a new directory and index it. Only indexed files are read, so retries are idempotent."""
        batch_dir = f"_batches/{self.name}/{uuid4().hex}"
        df.write.options(compression="zstd", maxRecordsPerFile=SEGMENT_ROWS).parquet(
            self.warehouse.folder(batch_dir)
        )
        file_path = concat(lit(f"{batch_dir}/"), "_metadata.file_name").alias("file")
        index_entries = (
            self._read_files([batch_dir])
            .select(*self.by, file_path, BATCH_COLUMN)
            .distinct()
        )
        self.warehouse.put_partitions(self.index, index_entries, [BATCH_COLUMN])

    def _read_files(self, paths: Sequence[str]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(self.schema)
        return (
            reader.parquet(*map(self.warehouse.folder, paths))
            if paths
            else reader.parquet().limit(0)
        )


def append_to_log(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    keys: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] = DataFrame.unionByName,
) -> BatchLog:
    """Idempotently append a batch with the given distinct `keys` to a log. `merge_fn` may drop superseded rows."""
    tagged_df = batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
    batch_log = BatchLog(warehouse, name, keys.columns, tagged_df.schema)
    warehouse.recover(name)
    if keys.count() <= MAX_REWRITTEN_PARTITIONS or warehouse.has(
        name, f"batch {batch_id}"
    ):
        merge_batch(
            warehouse, name, tagged_df, batch_id, merge_fn, batch_log.by, touched=keys
        )
    else:
        batch_log.put_files(tagged_df)
    return batch_log


def update_runs(
    warehouse: Warehouse,
    table: str,
    stale_blocks: DataFrame,
    partial_runs: DataFrame,
    batch_id: int,
    build_runs: Callable[[DataFrame], DataFrame],
) -> None:
    """Idempotently update a table of runs, where one late row can renumber the later runs of a match.

    Per-block runs are logged in `<table>_pieces`. The new `partial_runs` supersede those of `stale_blocks`,
    then `build_runs` merges the affected matches' partial runs into full runs without rereading input rows.
    """

    def upsert_partial_runs(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        return _get_latest_partial_runs(existing_df.unionByName(incoming_df))

    log_table = f"{table}_pieces"
    matches = stale_blocks.select(*MATCH_PARTITION_COLUMNS).distinct()
    _add_batch_column(warehouse, log_table)
    block_keys = stale_blocks.withColumnRenamed(LOG_BLOCK_COLUMN, BLOCK_COLUMN)
    recomputed_runs = partial_runs.join(
        broadcast_if_small(block_keys), block_keys.columns, "left_semi"
    )
    # Add a tombstone (null run) per stale block to supersede its old partial runs even if it has no new ones.
    runs_with_tombstones = recomputed_runs.unionByName(
        block_keys, allowMissingColumns=True
    )
    batch_log = append_to_log(
        warehouse,
        log_table,
        runs_with_tombstones,
        matches,
        batch_id,
        upsert_partial_runs,
    )
    latest_partial_runs = (
        _get_latest_partial_runs(batch_log.read(matches))
        .filter(col(RUN).isNotNull())
        .drop(BATCH_COLUMN)
    )
    warehouse.put_partitions(table, cluster_by_match(build_runs(latest_partial_runs)))


def _get_latest_partial_runs(partial_runs: DataFrame) -> DataFrame:
    latest_batch_id = F.max(BATCH_COLUMN).over(
        Window.partitionBy("match_id", BLOCK_COLUMN)
    )
    return (
        partial_runs.withColumn("_newest", latest_batch_id)
        .filter(col(BATCH_COLUMN) == col("_newest"))
        .drop("_newest")
    )


def _add_batch_column(warehouse: Warehouse, log_table: str) -> None:
    """Backfill a missing batch ID column with -1, so any batch supersedes the existing partial runs."""
    warehouse.recover(log_table)
    if (
        warehouse.has(log_table)
        and BATCH_COLUMN not in (existing_df := warehouse.read(log_table)).columns
    ):
        warehouse.rewrite(
            log_table,
            existing_df.withColumn(BATCH_COLUMN, lit(-1).cast("long")),
            layout=MATCH_PARTITION_COLUMNS,
        )
