"""Replay stored tables through the streaming jobs and return their sink tables."""

from pyspark.sql import DataFrame, SparkSession

from pitchflow.operators.gold import unpack_metrics
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.warehouse import Warehouse
from pitchflow.streaming import events, tracking
from pitchflow.streaming.runner import SEGMENT_COLUMN, replay_files


def stream_load_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tracking stream, keeping the latest version of each position."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    lines = replay_files(
        dataset.tracking_lines,
        dataset.path("tracking_lines"),
        warehouse.folder("inbox", "lines"),
    )
    tracking.load_tracking(lines, warehouse).awaitTermination()
    return warehouse.read(tracking.LIVE_POSITIONS).drop("frame_block")


def stream_load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append plays from the event stream to the play table, exactly once per event."""
    warehouse = Warehouse.temporary(spark)
    events.load_plays(
        _read_event_stream(warehouse, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(events.LIVE_PLAYS).drop(SEGMENT_COLUMN)


def stream_possession_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's live possession share over 30-second sliding windows."""
    warehouse = Warehouse.temporary(spark)
    tracking.possession_windows(
        _read_position_stream(warehouse, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tracking.LIVE_WINDOWS).drop(SEGMENT_COLUMN)


def stream_play_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each match's same-team play sequences, handling out-of-order events."""
    warehouse = Warehouse.temporary(spark)
    events.play_sequences(
        _read_event_stream(warehouse, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(events.LIVE_SEQUENCES)


def stream_live_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect continuous spells of live play in the position stream."""
    warehouse = Warehouse.temporary(spark)
    tracking.live_spells(
        _read_position_stream(warehouse, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(tracking.LIVE_SPELLS).drop(SEGMENT_COLUMN)


def stream_possession_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stage table from the position stream."""
    warehouse = Warehouse.temporary(spark)
    matches = Dataset(spark, data_dir).matches
    tracking.possession_zones(
        _read_position_stream(warehouse, data_dir), matches, warehouse
    ).awaitTermination()
    return unpack_metrics(warehouse.read(tracking.LIVE_STAGES))


def stream_event_ball_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event and position streams to summarize the ball's state in the second after each event."""
    warehouse = Warehouse.temporary(spark)
    streams = _read_event_stream(warehouse, data_dir), _read_position_stream(
        warehouse, data_dir
    )
    events.event_ball_join(*streams, warehouse).awaitTermination()
    return warehouse.read(events.LIVE_EVENT_BALL).drop(SEGMENT_COLUMN)


def _read_position_stream(warehouse: Warehouse, data_dir: str) -> DataFrame:
    dataset = Dataset(warehouse.spark, data_dir)
    landing_dir = warehouse.folder("inbox", "positions")
    return replay_files(
        dataset.positions, dataset.path("raw_positions"), landing_dir, order="timestamp"
    )


def _read_event_stream(warehouse: Warehouse, data_dir: str) -> DataFrame:
    dataset = Dataset(warehouse.spark, data_dir)
    landing_dir = warehouse.folder("inbox", "events")
    return replay_files(
        dataset.events, dataset.path("match_events"), landing_dir, order="event_time"
    )
