"""Read a dataset directory with one Parquet table per input type."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchflow.sources import schemas
from pitchflow.sources.event_schema import EVENTS
from pitchflow.sources.warehouse import Warehouse

_SCHEMAS = {
    "raw_positions": schemas.POSITIONS_SCHEMA,
    "continued_positions": schemas.POSITIONS_SCHEMA,
    "match_info": schemas.MATCH_INFO_SCHEMA,
    "match_players": schemas.MATCH_PLAYERS_SCHEMA,
    "match_events": EVENTS,
    "tracking_lines": schemas.LINE_ARCHIVE_SCHEMA,
    "sheet_files": schemas.FILE_ARCHIVE_SCHEMA,
    "event_files": schemas.FILE_ARCHIVE_SCHEMA,
}


@dataclass
class Dataset:
    """Input tables stored at `<folder>/<name>.parquet`, each as a single file or a directory.

    If `folder` is a warehouse, its tables are read instead, including materialized layers.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    @cached_property
    def positions(self) -> DataFrame:
        """One row per match, frame and tracked entity."""
        return self._read("raw_positions")

    @cached_property
    def continued_positions(self) -> DataFrame:
        """The remaining positions for halves where `positions` covers only the start."""
        return self._read("continued_positions")

    @cached_property
    def matches(self) -> DataFrame:
        """One row per match."""
        return self._read("match_info")

    @cached_property
    def players(self) -> DataFrame:
        """One row per match and listed player."""
        return self._read("match_players")

    @cached_property
    def events(self) -> DataFrame:
        """One row per logged event. The `detail` schema is inferred from the files."""
        return self.spark.read.parquet(self.path("match_events"))

    @cached_property
    def tracking_lines(self) -> DataFrame:
        """The archive of raw tracking lines."""
        return self._read("tracking_lines")

    @cached_property
    def sheet_files(self) -> DataFrame:
        """The archive of raw match sheets."""
        return self._read("sheet_files")

    @cached_property
    def event_files(self) -> DataFrame:
        """The archive of raw event files."""
        return self._read("event_files")

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read a table directory as a stream of existing and newly added files."""
        reader = self.spark.readStream.schema(_SCHEMAS[table])
        return (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(self.path(table))

    def stored_or(self, table: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read `table` if `folder` is a warehouse containing it; otherwise return `fallback()`."""
        return (
            self._warehouse.read(table)
            if self._warehouse and self._warehouse.has(table)
            else fallback()
        )

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        return Warehouse.find(self.spark, self.folder)

    def _read(self, table: str) -> DataFrame:
        return self.stored_or(
            table,
            lambda: self.spark.read.schema(_SCHEMAS[table]).parquet(self.path(table)),
        )
