"""Catalog tables in a single namespace, with writes that let an interrupted job be restarted safely.

Spark's file-based tables are not transactional, so two rules compensate. A table is marked as in progress
while it is being written, which blocks reads. In-place updates stage their new rows first, so that
`recover` can reapply them after an interruption. Each table supports one writer at a time.
"""

import atexit
import hashlib
import json
import logging
from collections.abc import Sequence
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, to_json
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchflow.session import configure_listing_parallelism
from pitchflow.shipping import create_scratch_dir
from pitchflow.sources.fields import quoted, text_literal
from pitchflow.sources.journal import StatusJournal, WriteState, TableStatus
from pitchflow.sources.locations import Location

log = logging.getLogger(__name__)

MATCH_PARTITION_COLUMNS = ("match_id",)

_NULL_MATCH_PARTITION = "match_id=__HIVE_DEFAULT_PARTITION__"


class TableError(RuntimeError):
    """A table is missing, half-written, not what was written to it, or not this warehouse's."""


class Warehouse:
    """Manages the tables `<namespace>.<name>`, stored in `<root>/<name>`. Creates the namespace if needed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "football",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = str(Location(spark, str(root)))
        self.namespace = namespace
        self.file_format = file_format
        self._journal = cache(
            lambda name: StatusJournal(spark, self.folder("_status", name))
        )
        self._version_in_catalog: dict[str, int] = {}
        configure_listing_parallelism(spark)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {text_literal(self.root)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in the cluster's shared scratch directory that lasts until the application exits."""
        root = create_scratch_dir(spark)
        name = root.rpartition("/")[2]
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_namespace, spark, name)
        return cls(spark, root, name)

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """Open the warehouse at `root` in a dedicated namespace, or return None if there is none."""
        if not Location(spark, f"{root}/_status").exists():
            return None
        return cls(
            spark,
            root,
            f"pitchflow_{hashlib.sha256(str(root).encode()).hexdigest()[:16]}",
        )

    def folder(self, *names: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.root, *names])

    def has(self, name: str, token: str | None = None) -> bool:
        """Return whether a table is fully written and, if `token` is given, its last write used that token."""
        status = self._journal(name).read()
        return (
            status is not None
            and status.state != WriteState.WRITING
            and token in (None, status.token)
        )

    def token(self, name: str) -> str | None:
        """Return the caller-supplied token of a table's last write, or None if it is not fully written."""
        return self._journal(name).read().token if self.has(name) else None

    def is_partitioned(self, name: str) -> bool:
        """Return whether a table is partitioned."""
        return bool(self._open(name).partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a table, preserving the column order it was written with."""
        status = self._open(name)
        df = self.spark.table(self._table(name)).selectExpr(*_quoted_columns(status))
        if (
            status.partition_by
            and Location(self.spark, self.folder(name, _NULL_MATCH_PARTITION)).exists()
        ):
            # Spark stores an empty partition value as null.
            return df.fillna({"match_id": ""})
        return df

    def read_matches(
        self, name: str, matches: DataFrame, by: Sequence[str] = MATCH_PARTITION_COLUMNS
    ) -> DataFrame:
        """Read the rows whose `by` partition values (by default, the match ID) occur in `matches`.

        The values are collected into a filter, so Spark prunes the other partitions and avoids shuffling the table.
        This collects one key per partition, which is less than Spark itself holds to plan the scan.
        """
        key_expr = by[0] if len(by) == 1 else f"concat_ws('/', {', '.join(by)})"
        # A metastore can only prune on individual columns; the composite key then makes the filter exact.
        filter_exprs = list(dict.fromkeys([*by, key_expr]))
        filter_values = matches.selectExpr(*filter_exprs).distinct().toArrow()
        df = self.read(name)
        for expression, values in zip(filter_exprs, filter_values.columns, strict=True):
            df = df.filter(
                f"{expression} IN ({', '.join(map(_sql_literal, values.unique().to_pylist() or [None]))})"
            )
        return df

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        token: str | None = None,
    ) -> int:
        """Overwrite a table's data and schema, and return the row count after validating it against the write.

        `rows` must not be derived from the target table; use `rewrite` for that.
        """
        journal = self._journal(name)
        table_dir = Location(self.spark, self.folder(name))
        if journal.read() is None and table_dir.exists():
            raise TableError(
                f"{table_dir} was not written by a warehouse; refusing to replace it"
            )
        status = TableStatus(
            WriteState.WRITING,
            rows.schema.toNullable().jsonValue(),
            list(partition_by),
            token,
        )
        self._unregister(name)
        journal.write(status)
        table_dir.make_folder()
        self._register(name, status)

        observation = Observation()
        self._insert(
            name, rows.observe(observation, count("*").alias("rows")), status, "static"
        )
        stored_count = self.spark.table(self._table(name)).count()
        if stored_count != observation.get.get("rows", 0):
            raise TableError(
                f"wrote {observation.get} to {name}, but read back {stored_count} rows"
            )
        self._commit(name, status)
        log.info("stored %d rows in %s", stored_count, name)
        return stored_count

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table. The write is not atomic, so callers must exclude rows that are already stored.

        Supports schema evolution: new columns and nested fields are added to the table and are null in older rows.
        """
        status = self._open(name)
        schema = rows.schema.toNullable()
        if not _is_read_compatible(schema, StructType.fromJson(status.schema)):
            raise TableError(
                f"the rows lack fields of {name}, or have them with other types"
            )
        if schema.jsonValue() != status.schema:
            self._journal(name).write(status, schema=schema.jsonValue())
            status = self._open(name)
        self._insert(name, rows, status, overwrite=None)
        self._commit(name, status)

    def put_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = MATCH_PARTITION_COLUMNS,
        matches: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate the other `matches`. Creates the table if needed.

        `rows` are written once, without staging, and must not be derived from the target table. After an
        interruption, the table is unreadable until the call is retried.
        """
        if not self.has(name):
            self.replace(name, rows, partition_by)
            return
        status = self._open(name, WriteState.READY, WriteState.PATCHING)
        self._commit(name, status, WriteState.PATCHING)
        if matches is None:
            self._insert(name, rows, status, "dynamic")
        else:
            observation = Observation()
            self._insert(
                name,
                rows.observe(observation, to_json(collect_set("match_id"))),
                status,
                "dynamic",
            )
            self._empty_matches(
                name,
                status,
                matches,
                keep=json.loads(next(iter(observation.get.values()), "[]")),
            )
        self._commit(name, status)

    def rewrite(
        self,
        name: str,
        rows: DataFrame,
        token: str | None = None,
        layout: Sequence[str] | None = None,
    ) -> None:
        """Atomically update a table in place with `rows`, which may be derived from the table itself.

        In a partitioned table, only the partitions present in `rows` are overwritten. If `layout` gives new
        partition columns (empty for no partitioning), the whole table and its schema are replaced instead.
        """
        status = self._open(name)
        staging_dir = f"_staging/{name}-{uuid4().hex}"
        changes = {
            "token": token,
            "staging": staging_dir,
            "replaces_all": layout is not None,
        }
        if layout is None:
            rows.selectExpr(*_quoted_columns(status)).write.parquet(
                self.folder(staging_dir)
            )
            self._commit(name, status, WriteState.STAGED, **changes)
        else:
            rows.write.parquet(self.folder(staging_dir))
            changes |= {
                "schema": rows.schema.toNullable().jsonValue(),
                "partition_by": list(layout),
            }
            self._journal(name).write(status, state=WriteState.STAGED, **changes)
        self.recover(name)
        Location(self.spark, self.folder(staging_dir)).remove()

    def recover(self, *names: str) -> None:
        """Apply each table's pending staged change, if any. Jobs that `rewrite` tables call this first."""
        for name in names:
            status = self._journal(name).read()
            if status is not None and status.state == WriteState.STAGED:
                self._publish(name, self._open(name, WriteState.STAGED))
                self._commit(name, status)
                log.info("applied the staged change to %s", name)

    def set_token(self, name: str, token: str) -> None:
        """Update a table's token without changing its data."""
        self._commit(name, self._open(name), token=token)

    def _open(self, name: str, *allowed_states: WriteState) -> TableStatus:
        """Validate and return a table's status, syncing the catalog entry with the latest write."""
        status = self._journal(name).read()
        if status is None or status.state not in (allowed_states or [WriteState.READY]):
            raise TableError(
                f"{name} is missing or half-written in {self.root}; run the job that writes it"
            )
        if self._version_in_catalog.get(name) != status.version:
            self._unregister(name)
            self._register(name, status)
            if status.partition_by:
                self.spark.catalog.recoverPartitions(self._table(name))
            self._version_in_catalog[name] = status.version
        return status

    def _commit(
        self,
        name: str,
        status: TableStatus,
        state: WriteState = WriteState.READY,
        **changes: object,
    ) -> None:
        self._version_in_catalog[name] = (
            self._journal(name).write(status, state=state, **changes).version
        )

    def _publish(self, name: str, status: TableStatus) -> None:
        staged_df = self.spark.read.schema(StructType.fromJson(status.schema)).parquet(
            self.folder(status.staging)
        )
        self._insert(
            name, staged_df, status, "static" if status.replaces_all else "dynamic"
        )

    def _empty_matches(
        self, name: str, status: TableStatus, matches: DataFrame, keep: list[str]
    ) -> None:
        """Truncate the non-empty partitions of `matches`, except for the match IDs in `keep`."""
        ids_to_truncate = set(
            matches.select("match_id").distinct().toArrow()["match_id"].to_pylist()
        ) - set(keep)
        if not ids_to_truncate:
            return
        existing_df = self.spark.table(self._table(name)).select("match_id")
        existing_df = existing_df.filter(
            f"coalesce(match_id, '') IN ({', '.join(map(_sql_literal, ids_to_truncate))})"
        )
        null_placeholders = ", ".join(
            ["NULL"] * (len(_quoted_columns(status)) - len(MATCH_PARTITION_COLUMNS))
        )
        for match_id in existing_df.distinct().toArrow()["match_id"].to_pylist():
            target = (
                f"{self._table(name)} PARTITION (match_id = {text_literal(match_id)})"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT {null_placeholders} LIMIT 0"
            )

    def _register(self, name: str, status: TableStatus) -> None:
        columns_ddl = StructType.fromJson(status.schema).toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(status.partition_by)})"
            if status.partition_by
            else ""
        )
        options_clause = (
            "OPTIONS (compression 'zstd')" if self.file_format == "parquet" else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._table(name)} ({columns_ddl}) USING {self.file_format} {options_clause} {partition_clause} "
            f"LOCATION {text_literal(self.folder(name))} COMMENT {text_literal(self._label(name))}"
        )

    def _unregister(self, name: str) -> None:
        """Drop this warehouse's catalog entry for a table. Tables are external, so the data files are preserved."""
        table = self._table(name)
        self._version_in_catalog.pop(name, None)
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).description != self._label(name):
                raise TableError(
                    f"{table} exists and is not stored in {self.root}; choose another namespace"
                )
            self.spark.sql(f"DROP TABLE {table}")

    def _insert(
        self, name: str, rows: DataFrame, status: TableStatus, overwrite: str | None
    ) -> None:
        """Append `rows`, or overwrite the whole table (`static`) or only the partitions they contain (`dynamic`)."""
        table = self._table(name)
        partition_columns = [quoted(column) for column in status.partition_by]
        data_columns = [
            column
            for column in _quoted_columns(status)
            if column not in partition_columns
        ]
        if overwrite:
            # Set the mode as a table option so it does not affect other writes in the session.
            self.spark.sql(
                f"ALTER TABLE {table} SET SERDEPROPERTIES (partitionOverwriteMode '{overwrite}')"
            )
        # Invalidate the cached version: a failed write can leave partitions unregistered in the catalog.
        self._version_in_catalog.pop(name, None)
        # A micro-batch runs in its own session, and each session caches table metadata separately.
        rows.sparkSession.catalog.refreshTable(table)
        rows.selectExpr(*data_columns, *partition_columns).write.insertInto(
            table, overwrite=overwrite is not None
        )
        self.spark.catalog.refreshTable(table)

    def _label(self, name: str) -> str:
        return f"pitchflow table in {self.folder(name)}"

    def _table(self, name: str) -> str:
        return quoted(self.namespace, name)


def _quoted_columns(status: TableStatus) -> list[str]:
    return [quoted(field["name"]) for field in status.schema["fields"]]


def _sql_literal(value: str | int | None) -> str:
    return str(value) if isinstance(value, int) else text_literal(value)


def _is_read_compatible(read_type: DataType, write_type: DataType) -> bool:
    """Return whether files written as `write_type` can be read as `read_type`."""
    if isinstance(read_type, ArrayType) and isinstance(write_type, ArrayType):
        return _is_read_compatible(read_type.elementType, write_type.elementType)
    if isinstance(read_type, StructType) and isinstance(write_type, StructType):
        return all(
            field.name in read_type.names
            and _is_read_compatible(read_type[field.name].dataType, field.dataType)
            for field in write_type
        )
    return read_type == write_type


def _drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a temporary warehouse's namespace from a persistent catalog, if a Spark session is still active."""
    if SparkSession.getActiveSession():
        spark.sql(f"DROP NAMESPACE IF EXISTS {quoted(name)} CASCADE")
