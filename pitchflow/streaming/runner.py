"""Helpers to create streaming sources, start queries and write micro-batches to the warehouse."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pitchflow.operators.blocks import cluster_by_match
from pitchflow.operators.lookups import estimate_size_bytes
from pitchflow.session import get_fixed_partition_count, get_streaming_session
from pitchflow.sources.locations import Location
from pitchflow.sources.warehouse import MATCH_PARTITION_COLUMNS, Warehouse

BATCH_COLUMN = "batch_id"
SEGMENT_COLUMN = "segment"
LOG_BLOCK_COLUMN = "log_block"
BLOCK_PARTITION_COLUMNS = ("match_id", LOG_BLOCK_COLUMN)

MAX_BATCH_ROWS = 30_000_000
SEGMENT_ROWS = 500_000
SUMMARY_SEGMENTS = 64

_FILES_PER_BATCH = 3
_FILE_BYTES = 256 * 1024 * 1024


def replay_as_stream(
    rows: DataFrame,
    staging_dir: str,
    batches: int = 3,
    max_rows: int = MAX_BATCH_ROWS,
    order: str | None = None,
) -> DataFrame:
    """Replay a static table as a stream by writing it to files in a new `staging_dir`.

    Produces `batches` micro-batches, or more if needed to keep each within `max_rows`, roughly sorted by `order`
    (by default, the first column). Each file is written by one task, so larger batches have more files.
    """
    n_rows = rows.count()
    batch_bytes = estimate_size_bytes(rows) / max(batches, n_rows / max_rows)
    files_per_batch = max(_FILES_PER_BATCH, math.ceil(batch_bytes / _FILE_BYTES))
    max_file_rows = max(max_rows // files_per_batch, 1)
    n_files = max(batches * files_per_batch, math.ceil(n_rows / max_file_rows))
    range_partitioned_df = rows.repartitionByRange(n_files, order or rows.columns[0])
    range_partitioned_df.write.option("maxRecordsPerFile", max_file_rows).parquet(
        staging_dir
    )
    return _read_file_stream(rows, staging_dir, min(files_per_batch, max_rows))


def replay_files(
    rows: DataFrame,
    source_dir: str,
    staging_dir: str,
    batches: int = 3,
    max_rows: int = MAX_BATCH_ROWS,
    order: str | None = None,
) -> DataFrame:
    """Like `replay_as_stream`, but avoid the copy where possible. `rows` must be an entire table.

    If the table consists of the Parquet files in `source_dir`, and they split into at least `batches` batches
    of at most `max_rows` rows, they are streamed in place, oldest first.
    """
    files = rows.inputFiles()
    source_location = str(Location(rows.sparkSession, source_dir))
    parent_dirs = {file.rpartition("/")[0] for file in files}
    if len(files) >= batches and all(
        str(Location(rows.sparkSession, parent)) == source_location
        for parent in parent_dirs
    ):
        max_file_rows = (
            rows.groupBy("_metadata.file_name").count().agg(F.max("count")).first()[0]
            or 1
        )
        if max_file_rows <= max_rows:
            return _read_file_stream(
                rows, source_dir, min(len(files) // batches, max_rows // max_file_rows)
            )
    return replay_as_stream(rows, staging_dir, batches, max_rows, order)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], time_column: str, max_delay: str | None
) -> DataFrame:
    """Deduplicate a stream across batches on `key` and `time_column`.

    Without `max_delay`, late rows are never dropped and state is retained indefinitely. A watermark delay
    such as `"7 days"` bounds the state, at the cost of dropping rows that arrive later than that.
    """
    watermarked_stream = (
        stream.withWatermark(time_column, max_delay) if max_delay else stream
    )
    return watermarked_stream.dropDuplicates([*key, time_column])


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    apply_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Start the query for `table`. It triggers every `interval` or, if None, processes available input and stops.

    A stateless query that reads each batch only once or twice is faster with `cache=False`.
    """

    def apply_uncached(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty() or not warehouse.has(table):
            apply_batch(batch_df, batch_id)

    def apply_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Stateful operators commit only once every partition of the batch has been computed.
            if batch_df.count() or not warehouse.has(table):
                apply_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    warehouse.recover(table)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_cached if cache else apply_uncached)
        .option("checkpointLocation", warehouse.folder("_progress", table))
        .trigger(**trigger)
        .start()
    )


def append_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batch_id: int,
    segment_rows: int = SEGMENT_ROWS,
) -> None:
    """Idempotently append a batch to a table.

    Small batches are compacted into the latest partition until it reaches `segment_rows`, so the file count
    scales with the number of rows rather than batches. `rows` is evaluated twice.
    """
    last_commit = json.loads(warehouse.token(table) or "{}")
    if last_commit.get("batch") == batch_id:
        return
    segment = last_commit.get("segment", 0)
    n_existing = last_commit.get("rows", 0)
    if n_existing >= segment_rows:
        segment, n_existing = segment + 1, 0
    n_incoming = rows.count()
    token = json.dumps(
        {"batch": batch_id, "segment": segment, "rows": n_existing + n_incoming}
    )
    n_files = max((n_existing + n_incoming) // segment_rows, 1)
    incoming_df = rows.withColumn(SEGMENT_COLUMN, lit(segment))
    if not warehouse.has(table):
        warehouse.replace(
            table, incoming_df.repartition(n_files), [SEGMENT_COLUMN], token
        )
    elif n_incoming:
        compacted_df = (
            warehouse.read(table)
            .filter(col(SEGMENT_COLUMN) == segment)
            .unionByName(incoming_df)
        )
        warehouse.rewrite(table, compacted_df.repartition(n_files), token)


def merge_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    partition_by: Sequence[str] = MATCH_PARTITION_COLUMNS,
    touched: DataFrame | None = None,
) -> None:
    """Idempotently overwrite the partitions affected by a batch with `merge_fn(existing_df, rows)`.

    Passing the affected partition keys as `touched` avoids an extra scan of `rows`.
    """
    token = f"batch {batch_id}"
    if not warehouse.has(table):
        warehouse.replace(
            table, _repartition_by(rows, partition_by), partition_by, token
        )
    elif not warehouse.has(table, token):
        merged_df = merge_fn(
            warehouse.read_matches(
                table, rows if touched is None else touched, partition_by
            ),
            rows,
        )
        warehouse.rewrite(table, _repartition_by(merged_df, partition_by), token=token)


def merge_summaries(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Like `merge_batch`, but avoid small files in a table with few rows per match.

    Matches are hashed into `SUMMARY_SEGMENTS` partitions, so `merge_fn` also receives existing rows of other
    matches and must preserve them. A table that is already partitioned by match keeps that layout.
    """

    def add_segment_column(summaries: DataFrame) -> DataFrame:
        return summaries.withColumn(
            SEGMENT_COLUMN, pmod(xxhash64("match_id"), SUMMARY_SEGMENTS)
        )

    def merge_segments(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return add_segment_column(
            merge_fn(existing_df.drop(SEGMENT_COLUMN), incoming_df.drop(SEGMENT_COLUMN))
        )

    if warehouse.has(table) and SEGMENT_COLUMN not in warehouse.read(table).columns:
        merge_batch(warehouse, table, rows, batch_id, merge_fn)
    else:
        merge_batch(
            warehouse,
            table,
            add_segment_column(rows),
            batch_id,
            merge_segments,
            [SEGMENT_COLUMN],
        )


def log_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batch_id: int,
    by: Sequence[str] = BLOCK_PARTITION_COLUMNS,
) -> str:
    """Idempotently append rows with a `log_block` column to a table's input log, and return the log table's name.

    The log is partitioned by the `by` columns (by default, match and block). Affected partitions are rewritten,
    so they stay compacted regardless of how many batches contribute to them.
    """
    log_table = f"{table}_input"
    warehouse.recover(log_table)
    tagged_df = rows.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
    merge_batch(warehouse, log_table, tagged_df, batch_id, DataFrame.unionByName, by)
    return log_table


def _read_file_stream(
    rows: DataFrame, source_dir: str, files_per_batch: int
) -> DataFrame:
    reader = get_streaming_session(rows.sparkSession).readStream.schema(rows.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _repartition_by(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    if "match_id" in partition_by:
        return cluster_by_match(rows)
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *partition_by)
