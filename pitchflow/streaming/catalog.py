"""Registry of streaming jobs, keyed by target table name."""

from pyspark.sql.streaming import StreamingQuery

from pitchflow.sources.dataset import Dataset
from pitchflow.sources.warehouse import Warehouse
from pitchflow.streaming import events, tracking

# Maps each target table to its job and source tables. Only `match_info` is read as a static table.
STREAMS = {
    tracking.LIVE_STAGES: (tracking.possession_zones, ("raw_positions", "match_info")),
    tracking.LIVE_POSITIONS: (tracking.load_tracking, ("tracking_lines",)),
    tracking.LIVE_WINDOWS: (tracking.possession_windows, ("raw_positions",)),
    tracking.LIVE_SPELLS: (tracking.live_spells, ("raw_positions",)),
    events.LIVE_EVENT_BALL: (events.event_ball_join, ("match_events", "raw_positions")),
    events.LIVE_SEQUENCES: (events.play_sequences, ("match_events",)),
    events.LIVE_PLAYS: (events.load_plays, ("match_events",)),
}

_STATELESS_TABLES = (
    tracking.LIVE_STAGES,
    tracking.LIVE_POSITIONS,
    events.LIVE_SEQUENCES,
)


def start_stream(
    table: str,
    data: Dataset,
    warehouse: Warehouse,
    interval: str | None = None,
    max_files: int | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Start the query that updates a live table from a dataset's new files, at most `max_files` per batch.

    By default, late rows are never dropped. A `max_delay` watermark such as `"7 days"` bounds a stateful query's state.
    """
    job, sources = STREAMS[table]
    if max_delay and table in _STATELESS_TABLES:
        raise ValueError(f"{table} keeps no state that a maximum delay could bound")
    inputs = (
        data.matches if source == "match_info" else data.stream(source, max_files)
        for source in sources
    )
    return job(
        *inputs, warehouse, interval, **({"max_delay": max_delay} if max_delay else {})
    )
