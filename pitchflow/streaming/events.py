"""Streaming jobs for the event feed. See `runner` for `interval` and `max_delay`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from pitchflow.config import ALIVE
from pitchflow.functions.clock import bucket_index
from pitchflow.operators import runs
from pitchflow.operators.blocks import BLOCK_COLUMN
from pitchflow.operators.events import COMPLETED, PLAY_ORDER, UNSUCCESSFUL, all_plays
from pitchflow.operators.sequences import SEQUENCE_INPUT_COLUMNS
from pitchflow.sources.warehouse import Warehouse
from pitchflow.streaming import runner
from pitchflow.streaming.history import update_runs
from pitchflow.streaming.tracking import get_ball_frames

# Target tables.
LIVE_PLAYS = "live_plays"
LIVE_SEQUENCES = "live_play_sequences"
LIVE_EVENT_BALL = "live_event_ball"

_EVENT_COLUMNS = ("event_id", "match_id", "event_time")
_LOG_BLOCK_SECONDS = 1_800


def load_plays(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Deduplicate each event's plays across batches and append them to the plays table."""
    plays = runner.deduplicate_stream(
        all_plays(events), ["event_id", "play_context"], "event_time", max_delay
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.append_batch(warehouse, LIVE_PLAYS, batch_df, batch_id)

    return runner.start(plays, warehouse, LIVE_PLAYS, apply_batch, interval)


def play_sequences(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each match's play sequences. A late play can split a sequence and renumber those after it.

    A batch reads plays only from the 30-minute blocks it affects and reuses the partial runs of the others.
    A match has few plays per block, so concurrent matches share a file in the input log.
    """
    log_block = bucket_index(unix_seconds("event_time"), _LOG_BLOCK_SECONDS).alias(
        runner.LOG_BLOCK_COLUMN
    )
    plays = (
        all_plays(events)
        .filter("team IS NOT NULL")
        .select(*SEQUENCE_INPUT_COLUMNS, log_block)
    )
    counts = {
        "n_plays": runs.count_rows(),
        "successful": runs.count_where(col("evaluation") == COMPLETED),
        "unsuccessful": runs.count_where(col("evaluation") == UNSUCCESSFUL),
    }

    def build_sequences(partial_runs: DataFrame) -> DataFrame:
        return runs.merge_runs(partial_runs, ["match_id"], ["team"], counts).selectExpr(
            "match_id",
            f"{runs.RUN} - 1 AS possession_seq",
            "team",
            *counts,
            f"{runs.RUN_START}.event_time AS seq_start",
            f"{runs.RUN_END}.event_time AS seq_end",
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_table = runner.log_batch(
            warehouse,
            LIVE_SEQUENCES,
            batch_df.distinct(),
            batch_id,
            by=[runner.LOG_BLOCK_COLUMN],
        )
        stale_blocks = batch_df.select(*runner.BLOCK_PARTITION_COLUMNS).distinct()
        logged_plays = (
            warehouse.read_matches(log_table, stale_blocks, [runner.LOG_BLOCK_COLUMN])
            .drop(runner.BATCH_COLUMN)
            .distinct()
        )
        plays_with_block = logged_plays.withColumnRenamed(
            runner.LOG_BLOCK_COLUMN, BLOCK_COLUMN
        )
        partial_runs = runs.aggregate_partial_runs(
            plays_with_block, ["match_id"], struct(*PLAY_ORDER), ["team"], counts
        )
        update_runs(
            warehouse,
            LIVE_SEQUENCES,
            stale_blocks,
            partial_runs,
            batch_id,
            build_sequences,
        )

    return runner.start(plays, warehouse, LIVE_SEQUENCES, apply_batch, interval)


def event_ball_join(
    events: DataFrame,
    positions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Aggregate ball metrics over the second after each event, regardless of which feed arrives first.

    The join key is the match and epoch second, so each event is compared with two seconds of frames rather
    than the whole match. Each event-frame pair is emitted once and merged into the event's stored metrics.
    """
    event_second = unix_seconds("event_time")
    keyed_events = runner.deduplicate_stream(
        events.select(*_EVENT_COLUMNS), ["event_id"], "event_time", max_delay
    ).withColumn("second", explode(array(event_second, event_second + 1)))
    frames = get_ball_frames(positions, max_delay).selectExpr(
        "match_id AS tracked_match",
        "unix_seconds(timestamp) AS tracked_second",
        "timestamp",
        "1L AS n_frames",
        f"if(ball_status = {ALIVE}, 1L, 0L) AS live_frames",
        "frame_id AS first_frame",
        "speed AS top_ball_speed",
    )
    join_condition = expr("""match_id = tracked_match AND second = tracked_second
        AND timestamp >= event_time AND timestamp < event_time + INTERVAL 1 SECOND""")
    metrics = {
        "n_frames": F.sum,
        "live_frames": F.sum,
        "first_frame": F.min,
        "top_ball_speed": F.max,
    }

    def aggregate_by_event(df: DataFrame) -> DataFrame:
        return df.groupBy(*_EVENT_COLUMNS).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in metrics.items())
        )

    def merge_metrics(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return aggregate_by_event(existing_df.unionByName(incoming_df))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.merge_summaries(
            warehouse,
            LIVE_EVENT_BALL,
            aggregate_by_event(batch_df),
            batch_id,
            merge_metrics,
        )

    joined_df = keyed_events.join(frames, join_condition).select(
        *_EVENT_COLUMNS, *metrics
    )
    return runner.start(joined_df, warehouse, LIVE_EVENT_BALL, apply_batch, interval)
