"""Read and write WARC archives as DataFrames of chunks, to avoid shuffling, sorting or loading whole records.

A chunk is a row with `record_id`, a zero-based `chunk_no`, `is_last`, up to `chunk_bytes` of payload in `data`,
and `digest`, the running SHA-1 of the payload up to and including the chunk.
Each chunk also carries its record's `record_type`, `date`, `url`, `content_type`, `refers_to`, `payload_bytes` and
`payload_digest` (hex SHA-1). For a revisit record, the last two describe the referenced payload, which it omits.
A page supplied as a single column value is held in full only by the task that scans and chunks it.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sha1,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitchflow.llm.rows import skew_safe_join
from pitchflow.llm.tasks import SLICE_SIZE, map_batches, iter_slices
from pitchflow.llm.warc_format import (
    FIELDS,
    RESPONSE,
    REVISIT,
    WarcError,
    read_records,
    write_records,
)
from pitchflow.session import materialize
from pitchflow.sources.locations import Location

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1_000

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_ROWS = 4_096
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys([*FIELDS, "content_type", "payload_digest"], pa.string())
    | {
        "payload_bytes": pa.int64(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
    }
)
_DIGESTED_CHUNK_SCHEMA = _CHUNK_SCHEMA.append(pa.field("digest", pa.string()))
_ARCHIVE_CHUNK_SCHEMA = _DIGESTED_CHUNK_SCHEMA.append(pa.field("archive", pa.string()))


def build_page_records(
    pages: DataFrame, *, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record from each row's `page_id`, `url` and `html`. Null `html` yields an empty `payload`."""
    return pages.select(
        concat_ws(":", lit("urn:page"), col("page_id").cast("string")).alias(
            "record_id"
        ),
        lit(RESPONSE).alias("record_type"),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        "url",
        lit(None).cast("string").alias("refers_to"),
        lit("text/html; charset=utf-8").alias("content_type"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from the id of a chunked `build_page_records` record, or null if it has none."""
    return regexp_extract(record_id_col, r"^urn:page:(-?\d+):", 1).try_cast("long")


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each record's `payload` into incrementally hashed chunks, emitted consecutively in one partition.

    The payload digest is appended to the record id, and a null `url` defaults to that id.
    """
    return map_batches(
        records,
        partial(_chunk_record_batches, chunk_bytes),
        from_arrow_schema(_DIGESTED_CHUNK_SCHEMA).toDDL(),
    )


def mark_revisits(
    chunks: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Replace each duplicate page with a revisit record of one empty chunk, keeping chunks ordered for writing.

    `chunks` must be the unmodified output of `chunk_records` and is scanned twice. Among pages with identical
    payloads of at least `min_revisit_bytes`, the one with the highest id remains the response and the rest become
    revisits of it. Duplicate rows yield duplicate records, all responses if they have that id. Null ids sort first.
    """
    is_large = col("payload_bytes") >= min_revisit_bytes
    responses = (
        chunks.where(is_large & col("is_last"))
        .groupBy(col("digest").alias("key"))
        .agg(
            F.max(struct(parse_page_id("record_id"), "record_id"))["record_id"].alias(
                "response_id"
            ),
            count("*").alias("n_records"),
            F.sum(col("chunk_no") + 1).alias("n_rows"),
        )
        .where("n_records > 1")
    )
    # Small payloads can be heavily duplicated. To avoid skew, give them per-partition join keys that never match.
    join_key = when(is_large, col("payload_digest")).otherwise(
        spark_partition_id().cast("string")
    )
    keyed_chunks = chunks.select(
        *_DIGESTED_CHUNK_SCHEMA.names,
        join_key.alias("key"),
        monotonically_increasing_id().alias("place"),
    )
    joined = skew_safe_join(keyed_chunks, materialize(responses), ["key"])
    is_revisit = col("response_id").isNotNull() & (
        col("record_id") != col("response_id")
    )
    revisit_overrides = {
        "record_type": lit(REVISIT),
        "refers_to": col("response_id"),
        "is_last": lit(True),
        "data": lit(b""),
        "digest": sha1(lit(b"")),
    }
    # A record's chunks share a join key and come from the same task, so the join keeps them in one partition.
    return (
        joined.where(~is_revisit | (col("chunk_no") == 0))
        .withColumns(
            {
                name: when(is_revisit, value).otherwise(col(name))
                for name, value in revisit_overrides.items()
            }
        )
        .sortWithinPartitions("place")
        .select(_DIGESTED_CHUNK_SCHEMA.names)
    )


def sort_chunks_for_write(chunks: DataFrame) -> DataFrame:
    """Deduplicate stored or shuffled chunks and restore the order required for writing."""
    deduplicated = chunks.dropDuplicates(["record_id", "chunk_no"])
    return deduplicated.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )


def write_archives(chunks: DataFrame, folder: str, level: int = 3) -> int:
    """Stream each partition to a `.warc.gz` file in a new folder and return the number of records written.

    Each record's chunks must be contiguous and in order, as returned by this module's functions, or the job
    fails. Control characters in headers are percent-encoded. Files are written to a temporary path and renamed
    when complete, and task retries overwrite them, so executor loss leaves no partial or duplicate records.
    The folder may be on any file system that PyArrow supports. Empty input produces an empty folder.
    """
    output_dir = Location(chunks.sparkSession, folder)
    if output_dir.exists():
        raise FileExistsError(str(output_dir))
    output_dir.make_folder()
    with_partition_id = chunks.select(
        *_CHUNK_SCHEMA.names, spark_partition_id().alias("part")
    )
    record_counts = map_batches(
        with_partition_id,
        partial(_write_archive, str(output_dir), level),
        "n_records long",
    )
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder as chunks, with the source file path in `archive`.

    `digest` is the running SHA-1 of the payload up to and including the chunk. On a record's last chunk, `intact`
    indicates whether it matches the header digest; it is null for revisits and records without that header.
    The payload excludes HTTP headers. Each task streams one archive, and a corrupt archive fails the job.
    """
    # The binaryFile source only lists the files when its `content` column is not selected.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    chunks = map_batches(
        files.repartitionByRange(max(files.count(), 1), "path"),
        partial(_read_archives, chunk_bytes),
        from_arrow_schema(_ARCHIVE_CHUNK_SCHEMA).toDDL(),
    )
    should_verify = col("is_last") & (col("record_type") != REVISIT)
    return chunks.withColumn(
        "intact", when(should_verify, col("digest") == col("payload_digest"))
    )


def _chunk_record_batches(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for record, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"], strict=True
        )
        for chunk in _chunk_record(
            record, memoryview(payload.as_buffer() or b""), chunk_bytes
        )
    )
    return _to_record_batches(chunks, _DIGESTED_CHUNK_SCHEMA)


def _chunk_record(
    record: dict, payload: memoryview, chunk_bytes: int
) -> Iterator[dict]:
    parts = [
        payload[start : start + chunk_bytes]
        for start in range(0, max(len(payload), 1), chunk_bytes)
    ]
    hasher, digests = hashlib.sha1(), []
    for part in parts:
        hasher.update(part)
        digests.append(hasher.hexdigest())
    record_id = f"{record['record_id']}:{digests[-1]}"
    url = record_id if record["url"] is None else record["url"]
    metadata = record | {
        "record_id": record_id,
        "url": url,
        "payload_digest": digests[-1],
        "payload_bytes": len(payload),
    }
    for chunk_no, (part, digest) in enumerate(zip(parts, digests, strict=True)):
        yield metadata | {
            "chunk_no": chunk_no,
            "is_last": chunk_no == len(parts) - 1,
            "data": bytes(part),
            "digest": digest,
        }


def _to_record_batches(
    chunks: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        n_bytes += len(chunk["data"])
        if n_bytes >= SLICE_SIZE or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string, which is not percent-encoded, to a PyArrow file system and path."""
    if location.startswith("file:"):
        return FileSystem.from_uri("/" + location.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(
        location.replace("s3a://", "s3://", 1).replace("%", "%25").replace(" ", "%20")
    )


def _write_archive(
    folder: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for row_slice in iter_slices(batch["data"])
        for chunk in batch[row_slice].to_pylist()
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, path = _resolve_location(folder)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_SIZE
    ) as stream:
        n_records = write_records(chain([first_chunk], chunks), stream, level)
    fs.move(temp_path, f"{path}/part-{first_chunk['part']:05}.warc.gz")
    yield pa.record_batch({"n_records": [n_records]})


def _read_archives(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
    chunks = (
        chunk | {"archive": path}
        for path in paths
        for chunk in _read_archive(path, chunk_bytes)
    )
    return _to_record_batches(chunks, _ARCHIVE_CHUNK_SCHEMA)


def _read_archive(location: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_location(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), SLICE_SIZE
    ) as stream:
        is_compressed = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        try:
            yield from read_records(
                io.BufferedReader(gzip.open(stream)) if is_compressed else stream,
                chunk_bytes,
            )
        except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise WarcError(f"{location}: {error}") from error
