"""Streaming jobs for the tracking feed. See `runner` for `interval` and `max_delay`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pitchflow.config import ALIVE, DEFAULT, GUEST, HOME, Config
from pitchflow.functions.rounding import percentage
from pitchflow.operators import gold, runs
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    frame_block,
    overlapping_blocks,
    time_block,
)
from pitchflow.operators.directions import (
    TEAM_HALF_KEYS,
    attack_directions,
    is_opening_frame,
)
from pitchflow.operators.positions import POSITION_KEY, SECTION_KEY, filter_entities
from pitchflow.operators.ranking import get_latest_records
from pitchflow.operators.states import frame_states, build_possession_states
from pitchflow.plans import deliveries
from pitchflow.plans.merges import overlay
from pitchflow.session import materialize
from pitchflow.sources.schemas import POSITIONS_SCHEMA
from pitchflow.sources.warehouse import Warehouse
from pitchflow.streaming import runner
from pitchflow.streaming.history import BatchLog, append_to_log, update_runs

# Target tables.
LIVE_POSITIONS = "live_positions"
LIVE_REJECTS = "live_rejected_positions"
LIVE_WINDOWS = "live_possession_windows"
LIVE_SPELLS = "live_spells"
LIVE_STAGES = "live_possession_zones"


def get_ball_frames(positions: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Return a deduplicated stream with the ball's row for each frame."""
    return runner.deduplicate_stream(
        filter_entities(positions, "ball"),
        ["match_id", "frame_id"],
        "timestamp",
        max_delay,
    )


def load_tracking(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each position, storing its `line_id` so an older line cannot overwrite it.

    The table is partitioned by match and `frame_block`, so a batch for a match in progress rewrites only
    the last few minutes of data.
    """

    def upsert_positions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_records(
            existing_df.unionByName(incoming_df), POSITION_KEY, ["line_id"]
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = deliveries.sort_tracking(batch_df)
        runner.append_batch(warehouse, LIVE_REJECTS, delivery.rejected, batch_id)
        positions = delivery.accepted.select(
            *POSITIONS_SCHEMA.names, "line_id", frame_block().alias("frame_block")
        )
        runner.merge_batch(
            warehouse,
            LIVE_POSITIONS,
            positions,
            batch_id,
            upsert_positions,
            ("match_id", "frame_block"),
        )

    warehouse.recover(LIVE_REJECTS)
    return runner.start(lines, warehouse, LIVE_POSITIONS, apply_batch, interval)


def possession_windows(
    positions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_delay: str | None = None,
    length: str = "30 seconds",
    slide: str = "10 seconds",
) -> StreamingQuery:
    """Maintain each match's in-play possession share over sliding windows. Only updated windows are emitted."""
    side_in_possession = when(col("ball_status") == ALIVE, col("ball_possession"))
    counts = {
        "n_frames": F.count("*"),
        "home_frames": count_if(side_in_possession == HOME),
        "guest_frames": count_if(side_in_possession == GUEST),
    }
    windows = (
        get_ball_frames(positions, max_delay)
        .groupBy("match_id", window("timestamp", length, slide))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .selectExpr(
            "match_id",
            "window.start AS window_start",
            "window.end AS window_end",
            *counts,
        )
        .withColumn(
            "home_pct",
            percentage(col("home_frames"), col("home_frames") + col("guest_frames")),
        )
    )

    def upsert_windows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return overlay(existing_df, incoming_df, ["match_id", "window_start"])

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.merge_summaries(
            warehouse, LIVE_WINDOWS, batch_df, batch_id, upsert_windows
        )

    return runner.start(
        windows, warehouse, LIVE_WINDOWS, apply_batch, interval, output_mode="update"
    )


def live_spells(
    positions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_delay: str | None = None,
    gap_millis: int = 300,
    config: Config = DEFAULT,
) -> StreamingQuery:
    """Sessionize in-play frames into continuous spells. A gap of at least `gap_millis` ends a spell.

    New frames are aggregated into spells and merged with adjacent or overlapping stored spells. Spark's
    session windows would either delay output until the watermark passes or rewrite all results on every batch.
    """
    max_gap_micros = gap_millis * 1_000 - 1
    counts = {
        "n_frames": runs.count_rows(),
        "home_frames": runs.count_where(col("ball_possession") == HOME),
        "guest_frames": runs.count_where(col("ball_possession") == GUEST),
    }
    boundary_columns = {runs.RUN_START: "start_time", runs.RUN_END: "end_time"}

    def convert_to_spells(runs_df: DataFrame) -> DataFrame:
        timestamps = (
            timestamp_micros(run_column).alias(time_column)
            for run_column, time_column in boundary_columns.items()
        )
        return runs_df.select("match_id", *timestamps, *counts)

    def merge_spells(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        boundary_micros = {
            run_column: unix_micros(time_column)
            for run_column, time_column in boundary_columns.items()
        }
        partial_runs = existing_df.unionByName(incoming_df).withColumns(boundary_micros)
        return convert_to_spells(
            runs.merge_runs(partial_runs, ["match_id"], [], counts, max_gap_micros)
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        frames = batch_df.withColumn(BLOCK_COLUMN, time_block("timestamp", config))
        runs_df = runs.aggregate_runs(
            frames, ["match_id"], unix_micros("timestamp"), [], counts, max_gap_micros
        )
        runner.merge_summaries(
            warehouse, LIVE_SPELLS, convert_to_spells(runs_df), batch_id, merge_spells
        )

    in_play_frames = get_ball_frames(
        positions.filter(col("ball_status") == ALIVE), max_delay
    )
    frames = in_play_frames.select("match_id", "timestamp", "ball_possession")
    return runner.start(frames, warehouse, LIVE_SPELLS, apply_batch, interval)


def possession_zones(
    positions: DataFrame,
    match_info: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    config: Config = DEFAULT,
) -> StreamingQuery:
    """Maintain the possession stage table. Late rows are never dropped.

    A batch recomputes partial stages only for the blocks it affects, so its cost does not grow as the match
    progresses. A whole half is recomputed only if new opening frames change a team's attacking direction.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Also log each block's last frame under the next block, whose first frame needs it for lookback.
        log_df = batch_df.withColumn(
            runner.LOG_BLOCK_COLUMN,
            overlapping_blocks(col("frame_id"), config.block_frames, 1),
        )
        batch_blocks = materialize(
            log_df.groupBy(*runner.BLOCK_PARTITION_COLUMNS).agg(
                bool_or(is_opening_frame(config)).alias("opens")
            )
        )
        stale_blocks = batch_blocks.select(*runner.BLOCK_PARTITION_COLUMNS)
        batch_log = append_to_log(
            warehouse, f"{LIVE_STAGES}_input", log_df, stale_blocks, batch_id
        )
        opening_blocks = batch_blocks.filter("opens")
        if batch_id and not opening_blocks.isEmpty():
            other_blocks = materialize(
                batch_log.keys_of(opening_blocks).join(
                    stale_blocks, list(runner.BLOCK_PARTITION_COLUMNS), "left_anti"
                )
            )
            if not other_blocks.isEmpty():
                stale_blocks = materialize(
                    stale_blocks.union(
                        _find_direction_changed_blocks(
                            batch_log, other_blocks, batch_id, match_info, config
                        )
                    )
                )

        frames = frame_states(
            batch_log.read(stale_blocks),
            match_info,
            config,
            openings=_read_opening_frames(batch_log, stale_blocks, config),
        )
        partial_stages = gold.aggregate_partial_stages(
            build_possession_states(frames, config), config
        )
        update_runs(
            warehouse, LIVE_STAGES, stale_blocks, partial_stages, batch_id, build_stages
        )

    def build_stages(partial_stages: DataFrame) -> DataFrame:
        return gold.pack_metrics(gold.merge_partial_stages(partial_stages, config))

    filtered_positions = filter_entities(positions, "non_referee").drop(
        "z", "acceleration", "m_flag"
    )
    return runner.start(
        filtered_positions, warehouse, LIVE_STAGES, apply_batch, interval, cache=False
    )


def _find_direction_changed_blocks(
    batch_log: BatchLog,
    blocks: DataFrame,
    batch_id: int,
    match_info: DataFrame,
    config: Config,
) -> DataFrame:
    """Return the `blocks` with rows in a half for which this batch changed a team's attacking direction."""
    opening_frames = _read_opening_frames(batch_log, blocks, config)
    previous_directions = attack_directions(
        opening_frames.filter(col(runner.BATCH_COLUMN) != batch_id), match_info, config
    )
    current_directions = attack_directions(opening_frames, match_info, config)
    changed_halves = materialize(
        current_directions.join(
            previous_directions, [*TEAM_HALF_KEYS, "attacking_direction"], "left_anti"
        ).select(*SECTION_KEY)
    )
    blocks_by_half = (
        batch_log.read(blocks.join(changed_halves, "match_id", "left_semi"))
        .select(*SECTION_KEY, runner.LOG_BLOCK_COLUMN)
        .distinct()
    )
    return (
        blocks_by_half.join(changed_halves, list(SECTION_KEY), "left_semi")
        .select(*runner.BLOCK_PARTITION_COLUMNS)
        .distinct()
    )


def _read_opening_frames(
    batch_log: BatchLog, matches: DataFrame, config: Config
) -> DataFrame:
    """Read the opening frames of `matches`, scanning only their blocks and excluding overlap copies."""
    opening_block_ids = {
        frame // config.block_frames
        for start in config.half_starts.values()
        for frame in range(start, start + config.opening_span + 1)
    }
    log_block = explode(lit(sorted(opening_block_ids)).cast("array<long>")).alias(
        runner.LOG_BLOCK_COLUMN
    )
    log_df = batch_log.read(matches.select("match_id", log_block))
    return log_df.filter(
        (col(runner.LOG_BLOCK_COLUMN) == frame_block(config)) & is_opening_frame(config)
    )
