"""Player reports: trajectories, workload, high-speed runs and offside spells."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.entities import is_active
from pitchflow.functions.rounding import round_half_up
from pitchflow.operators import presence, runs
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    deal_blocks,
    frame_block,
    size_block_partitions,
)
from pitchflow.operators.bronze import MOMENTS, ball_distance
from pitchflow.operators.frames import (
    nest_frames_by_block,
    add_previous_frame,
    explode_with_previous,
)
from pitchflow.operators.lookups import get_roster_entries
from pitchflow.operators.positions import (
    MATCH_PERSON_KEY,
    SECTION_KEY,
    deduplicate_positions_by_block,
    deduplicate_positions,
    filter_entities,
)
from pitchflow.operators.ranking import sort_and_limit, exclusive_prefix_sum

# Thresholds in m/s: the minimum for high-speed running, and the limit above which a reading is a tracking error.
HIGH_SPEED = 5.5
MAX_PLAUSIBLE_SPEED = 12.0

_TRACE_MEASURES = ("x", "y", "speed", "ball_distance")
_TRACE_COLUMNS = tuple(
    name for column in _TRACE_MEASURES for name in (column, f"prev_{column}")
)


def get_entity_trace(
    bronze: DataFrame, match_id: str, person_id: str, limit: int | None = None
) -> DataFrame:
    """Return one entity's current and previous values from a stored bronze layer, ordered by frame."""
    entity_rows = bronze.filter(
        (col("match_id") == match_id) & (col("person_id") == person_id)
    )
    return sort_and_limit(
        entity_rows.select("frame_id", *_TRACE_COLUMNS), ["frame_id"], limit
    )


def entity_traces(positions: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Build each entity's trajectory per match, numbered by `step`, with current and previous values.

    Steps are numbered within each block, then offset by the number of steps in earlier blocks. The offsets
    come from the presence masks, which avoids shuffling the trajectories again.
    """
    config = size_block_partitions(positions, config)
    offsets = (
        presence.count_continued_per_block(positions, config)
        .withColumn(
            "offset",
            exclusive_prefix_sum("continued", MATCH_PERSON_KEY, [BLOCK_COLUMN]),
        )
        .filter("offset > 0 AND person_id IS NOT NULL")
        .transform(deal_blocks, config)
        .groupBy("match_id", BLOCK_COLUMN)
        .agg(
            map_from_entries(collect_list(struct("person_id", "offset"))).alias(
                "offsets"
            )
        )
    )
    frames = nest_frames_by_block(positions, ["x", "y", "speed"], ["x", "y"], config)
    frames_with_previous = add_previous_frame(
        frames, ["entities", "frame_ball_x", "frame_ball_y"], config
    )
    traces = explode_with_previous(
        frames_with_previous.join(
            offsets.hint("merge"), ["match_id", BLOCK_COLUMN], "left"
        )
    )
    distances = {f"{prefix}ball_distance": ball_distance(prefix) for prefix in MOMENTS}
    step = col("offset") + row_number().over(
        Window.partitionBy(*MATCH_PERSON_KEY, BLOCK_COLUMN).orderBy("frame_id")
    )
    return traces.withColumns(
        {"offset": zeroifnull(try_element_at("offsets", "person_id")), **distances}
    ).select(
        *MATCH_PERSON_KEY, step.cast("int").alias("step"), "frame_id", *_TRACE_COLUMNS
    )


def player_workload(
    positions: DataFrame, players: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Aggregate tracked time, distance and speed per player and match, left-joined to the roster."""
    metrics = {
        "tracked_sec": count("*") / config.frames_per_second,
        "total_distance": F.sum("distance"),
        "avg_speed": avg(_plausible_speed()),
        "top_speed": F.max(_plausible_speed()),
    }
    workload = (
        deduplicate_positions_by_block(filter_entities(positions, "player"), config)
        .groupBy(*MATCH_PERSON_KEY, "team_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    roster = get_roster_entries(players, "short_name", "playing_position").withColumn(
        "listed", lit(True)
    )
    return workload.join(roster, list(MATCH_PERSON_KEY), "left").select(
        *MATCH_PERSON_KEY,
        "team_id",
        isnotnull("listed").alias("on_sheet"),
        "short_name",
        "playing_position",
        *metrics,
    )


def detect_high_speed_runs(
    positions: DataFrame, min_seconds: float = 1.0, config: Config = DEFAULT
) -> DataFrame:
    """Detect each player's runs of consecutive high-speed frames lasting at least `min_seconds`."""
    high_speed_rows = filter_entities(positions, "player").filter(
        col("speed").between(HIGH_SPEED, MAX_PLAUSIBLE_SPEED)
    )
    measures = {
        "num_frames": runs.count_rows(),
        "top_speed": runs.Measure("max", "speed"),
        "run_distance": runs.Measure("sum", "distance"),
    }
    frames = deduplicate_positions(high_speed_rows).withColumn(
        BLOCK_COLUMN, frame_block(config)
    )
    return _aggregate_consecutive_frames(frames, measures).filter(
        col("num_frames") >= min_seconds * config.frames_per_second
    )


def count_player_zone_transitions(bronze: DataFrame) -> DataFrame:
    """Count zone-to-zone transitions per player and match, with their mean speed.

    The current and previous positions must be non-null and normalized in the same direction; otherwise a zone
    change would not reflect movement. An unknown direction, as in extra time, is treated as direction -1.
    """
    coordinate_columns = [
        prefix + name for prefix in MOMENTS for name in ("x_norm", "y_norm")
    ]
    comparison_columns = [
        prefix + name
        for prefix in MOMENTS
        for name in ("attacking_direction", "pitch_zone")
    ]
    return (
        filter_entities(bronze, "player")
        # The generator blocks predicate pushdown, so the filters reuse these values instead of recomputing them.
        .select(
            *MATCH_PERSON_KEY,
            "team_id",
            "speed",
            inline(array(struct(*coordinate_columns, *comparison_columns))),
        )
        .dropna(subset=coordinate_columns)
        .filter(
            "(attacking_direction <=> 1) = (prev_attacking_direction <=> 1) AND pitch_zone != prev_pitch_zone"
        )
        .withColumnsRenamed({"prev_pitch_zone": "from_zone", "pitch_zone": "to_zone"})
        .groupBy(*MATCH_PERSON_KEY, "team_id", "from_zone", "to_zone")
        .agg(count("*").alias("n_moves"), avg(_plausible_speed()).alias("avg_speed"))
    )


def detect_offside_spells(possession_states: DataFrame) -> DataFrame:
    """Detect runs of consecutive live frames in which a player of the team in possession is in an offside position.

    An offside position is beyond the halfway line, the ball and the opponent's offside line; `max_margin` is
    the largest margin in metres. `possession_states` comes from `build_possession_states` over complete teams.
    A half is included only if the two teams are known to attack in opposite directions.
    """
    last_defender_x = col("pitch_x") - col("opponent_offside_line")
    boundary = when(
        last_defender_x.isNotNull(),
        greatest(col("pitch_x") / 2, "ball.x_norm", last_defender_x),
    )
    offside_rows = (
        possession_states.filter(is_active())
        .filter("home_direction != guest_direction AND ball.x_norm IS NOT NULL")
        .withColumn("boundary", boundary)
        .select(
            *SECTION_KEY,
            BLOCK_COLUMN,
            "frame_id",
            "team_id",
            "boundary",
            inline("players"),
        )
        .withColumn("margin", round_half_up(col("x_norm") - col("boundary"), 2))
        .filter("margin > 0")
    )
    measures = {
        "num_frames": runs.count_rows(),
        "max_margin": runs.Measure("max", "margin"),
    }
    return _aggregate_consecutive_frames(offside_rows, measures)


def _plausible_speed() -> Column:
    return when(col("speed") <= MAX_PLAUSIBLE_SPEED, col("speed"))


def _aggregate_consecutive_frames(
    df: DataFrame, measures: Mapping[str, runs.Measure]
) -> DataFrame:
    """Aggregate `measures` over each person's runs of consecutive frames."""
    return (
        runs.aggregate_runs(
            df, presence.TRACK_KEY, col("frame_id"), [], measures, max_step=1
        )
        .withColumnsRenamed({runs.RUN_START: "start_frame", runs.RUN_END: "end_frame"})
        .select(
            *MATCH_PERSON_KEY,
            "start_frame",
            "end_frame",
            "game_section",
            "team_id",
            *measures,
        )
    )
