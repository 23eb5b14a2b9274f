"""Data quality checks for the raw tables and their derived layers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pitchflow.operators.directions import attack_directions
from pitchflow.operators.events import flatten_events
from pitchflow.operators.positions import filter_entities
from pitchflow.operators.presence import get_continued_frames
from pitchflow.operators.silver import build_team_frame_metrics
from pitchflow.plans import loads, tables
from pitchflow.quality import columns, tracking
from pitchflow.queries.common import get_bronze, get_stages
from pitchflow.session import materialize
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.folders import export_lines, read_lines
from pitchflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the positions table."""
    return tracking.find_duplicate_keys(Dataset(spark, data_dir).positions)


def ball_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ball rows for dead-ball movement and invalid possession codes."""
    return tracking.check_ball_state(Dataset(spark, data_dir).positions)


def side_switch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each goalkeeper switches sides at half time and is positioned near their own goal."""
    dataset = Dataset(spark, data_dir)
    return tracking.check_side_switch(
        attack_directions(dataset.positions, dataset.matches), dataset.matches
    )


def half_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each half starts at the expected frame and whether previous-frame values leak across halves."""
    return tracking.check_half_boundaries(Dataset(spark, data_dir).positions)


def frame_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each half's frame range, missing frames and entity count consistency for rows retained in bronze."""
    return tracking.check_frame_completeness(
        get_continued_frames(Dataset(spark, data_dir).positions)
    )


def frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each half's frame sequence for rows retained in bronze."""
    return tracking.find_frame_gaps(
        get_continued_frames(Dataset(spark, data_dir).positions, "team_id")
    )


def dropped_row_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions dropped from bronze for having no previous frame, labelled by cause."""
    return tracking.classify_dropped_rows(Dataset(spark, data_dir).positions)


def roster_tracking_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked players missing from the roster or listed under another team, and untracked starters."""
    dataset = Dataset(spark, data_dir)
    return tracking.reconcile_roster_with_tracking(dataset.positions, dataset.players)


def bronze_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the bronze layer."""
    return columns.audit_nulls(get_bronze(Dataset(spark, data_dir)))


def event_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that flattening preserves every nested event field and all its values."""
    events = Dataset(spark, data_dir).events
    return columns.check_field_coverage(events, flatten_events(events))


def tracking_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tracking records and check that every source field is present in the target table."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = export_lines(
        Dataset(spark, data_dir).tracking_lines, warehouse.folder("inbox")
    )
    loads.load_tracking(landing_dir, warehouse)
    return columns.tracking_field_coverage(
        read_lines(spark, landing_dir), warehouse.read(tables.POSITIONS)
    )
