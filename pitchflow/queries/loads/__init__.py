"""Ingest tracking, match sheet and event files, as a full load or a merge into existing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchflow.operators.events import ENVELOPE_COLUMNS
from pitchflow.plans import loads, tables
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.folders import export_documents, export_lines
from pitchflow.sources.schemas import MATCH_INFO_SCHEMA, POSITIONS_SCHEMA
from pitchflow.sources.warehouse import Warehouse


def load_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSONL tracking files into a typed table with one row per entity and frame."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = export_lines(
        Dataset(spark, data_dir).tracking_lines, warehouse.folder("inbox")
    )
    loads.load_tracking(landing_dir, warehouse)
    return warehouse.read(tables.POSITIONS).select(*POSITIONS_SCHEMA.names)


def load_match_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load match-sheet XML into the match, player, referee and staff tables, and return the matches."""
    return (
        _load_sheets(spark, data_dir, tuple(loads.SHEET_TABLES))
        .read(tables.MATCHES)
        .select(*MATCH_INFO_SCHEMA.names)
    )


def load_sheet_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the players listed on the match sheets."""
    return _load_sheets(spark, data_dir, [tables.PLAYERS]).read(tables.PLAYERS)


def load_sheet_referees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the officials listed on the match sheets."""
    return _load_sheets(spark, data_dir, [tables.REFEREES]).read(tables.REFEREES)


def load_sheet_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coaching staff listed on the match sheets."""
    return _load_sheets(spark, data_dir, [tables.STAFF]).read(tables.STAFF)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event XML into the event, play and sequence tables, and return each event with its type."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = export_documents(
        Dataset(spark, data_dir).event_files, warehouse.folder("inbox")
    )
    loads.load_events(landing_dir, warehouse)
    return warehouse.read(tables.FLAT_EVENTS).select(*ENVELOPE_COLUMNS, "event_type")


def _load_sheets(spark: SparkSession, data_dir: str, only: Sequence[str]) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    landing_dir = export_documents(
        Dataset(spark, data_dir).sheet_files, warehouse.folder("inbox")
    )
    loads.load_match_sheets(landing_dir, warehouse, only)
    return warehouse
