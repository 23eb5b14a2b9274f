"""Data quality checks for tracking positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from pitchflow.config import DEAD, DEFAULT, FIRST_HALF, GUEST, HOME, SECOND_HALF, Config
from pitchflow.operators import presence, runs
from pitchflow.operators.blocks import BLOCK_COLUMN, frame_block
from pitchflow.operators.lookups import attach_match_context, get_roster_entries
from pitchflow.operators.positions import (
    MATCH_PERSON_KEY,
    POSITION_KEY,
    SECTION_KEY,
    filter_entities,
)
from pitchflow.operators.profiles import (
    count_by_keys,
    get_distinct_keys,
    compute_frame_extent,
)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = POSITION_KEY) -> DataFrame:
    """Return duplicate keys with their row counts."""
    return count_by_keys(df, *keys).filter("n_rows > 1")


def check_ball_state(positions: DataFrame) -> DataFrame:
    """Count rows per ball state, flagging dead-ball movement and invalid possession codes."""
    ball = filter_entities(positions, "ball").withColumn(
        "distance_is_zero", col("distance") == 0
    )
    is_dead_ball_moving = (col("ball_status") == DEAD) & ~col("distance_is_zero")
    return count_by_keys(
        ball, "ball_status", "ball_possession", "distance_is_zero"
    ).withColumns(
        {
            "dead_ball_moves": coalesce(is_dead_ball_moving, lit(False)),
            "bad_possession_code": coalesce(
                ~col("ball_possession").isin(HOME, GUEST), lit(True)
            ),
        }
    )


def check_side_switch(
    directions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Check each goalkeeper's side switch and distance to the goal line, given `attack_directions` output."""
    half_by_column = {"first_gk_x": FIRST_HALF, "second_gk_x": SECOND_HALF}
    goalkeepers = directions.groupBy("match_id", "team_id").agg(
        *(
            F.max(when(col("game_section") == half, col("gk_avg_x"))).alias(c)
            for c, half in half_by_column.items()
        )
    )
    return attach_match_context(goalkeepers, match_info, config).select(
        *goalkeepers.columns,
        *((col("pitch_x") / 2 - F.abs(c)).alias(f"{c}_norm") for c in half_by_column),
        ((col("first_gk_x") < 0) != (col("second_gk_x") < 0)).alias("switched"),
    )


def check_half_boundaries(positions: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Check that each match has both kick-off frames, and count rows whose previous frame is in another half."""

    def when_in_half(half: str, value: Column) -> Column:
        return when(col("game_section") == half, value)

    def has_kickoff_frame(half: str) -> Column:
        return (
            count_if(
                when_in_half(
                    half, presence.is_frame_bit_set("tracked", config.half_starts[half])
                )
            )
            > 0
        )

    return (
        presence.build_presence_masks(positions)
        .groupBy("match_id")
        .agg(
            has_kickoff_frame(FIRST_HALF).alias("has_first_start"),
            has_kickoff_frame(SECOND_HALF).alias("has_second_start"),
            F.max(when_in_half(FIRST_HALF, presence.last_frame(col("tracked")))).alias(
                "first_half_last_frame"
            ),
            F.min(
                when_in_half(SECOND_HALF, presence.first_frame(col("tracked")))
            ).alias("second_half_first_frame"),
            F.sum(bit_count("crossed")).alias("n_leaks"),
        )
    )


def check_frame_completeness(df: DataFrame) -> DataFrame:
    """Return the frame range, missing frame count and variation in entities per frame for each half."""
    entity_count_histogram = (
        count_by_keys(df, *SECTION_KEY, "frame_id")
        .groupBy(*SECTION_KEY, col("n_rows").alias("entities"))
        .agg(
            count("*").alias("frames"),
            F.min("frame_id").alias("first"),
            F.max("frame_id").alias("last"),
        )
    )
    return entity_count_histogram.groupBy(*SECTION_KEY).agg(
        F.sum(col("entities") * col("frames")).alias("n_rows"),
        F.sum("frames").alias("n_frames"),
        F.min("first").alias("min_frame"),
        F.max("last").alias("max_frame"),
        (F.max("last") - F.min("first") + 1 - F.sum("frames")).alias("missing_frames"),
        F.min("entities").alias("min_entities"),
        F.max("entities").alias("max_entities"),
        count("*").alias("distinct_entity_counts"),
    )


def find_frame_gaps(df: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return the gaps in each half's frame sequence, with the frame IDs before and after each gap."""
    frames = get_distinct_keys(df, [*SECTION_KEY, "frame_id"]).withColumn(
        BLOCK_COLUMN, frame_block(config)
    )
    contiguous_runs = runs.aggregate_runs(
        frames, SECTION_KEY, col("frame_id"), [], {}, max_step=1
    )
    previous_end = lag(runs.RUN_END).over(
        Window.partitionBy(*SECTION_KEY).orderBy(runs.RUN)
    )
    return (
        contiguous_runs.select(
            *SECTION_KEY,
            col(runs.RUN_START).alias("frame_id"),
            previous_end.alias("prev_frame"),
        )
        .filter("prev_frame IS NOT NULL")
        .withColumn("missing_frames", expr("frame_id - prev_frame - 1"))
    )


def classify_dropped_rows(positions: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return the positions dropped from bronze for having no previous frame, labelled by cause."""
    cause = (
        when(col("frame_id").isin(*config.half_starts.values()), "half_start")
        .when(isnull("last_seen_frame"), "late_entrant")
        .otherwise("re_entry")
    )
    track_starts = presence.explode_frame_mask(
        presence.build_presence_history(positions), "started"
    )
    last_seen = coalesce(
        presence.last_frame(presence.bits_before_frame("all_tracked")), "seen_before"
    )
    return track_starts.withColumn("last_seen_frame", last_seen).select(
        *MATCH_PERSON_KEY,
        "frame_id",
        "game_section",
        "team_id",
        cause.alias("cause"),
        "last_seen_frame",
    )


def reconcile_roster_with_tracking(
    positions: DataFrame, players: DataFrame
) -> DataFrame:
    """Return mismatches between tracked players and the roster, for matches present in both sources."""
    tracked_entities = compute_frame_extent(positions, [*MATCH_PERSON_KEY, "team_id"])
    roster = get_roster_entries(players, "team_id", "starting")
    common_matches = tracked_entities.select("match_id").intersect(
        roster.select("match_id")
    )
    tracked_players = filter_entities(tracked_entities, "player").withColumnRenamed(
        "team_id", "tracked_team_id"
    )
    issue = (
        when(isnull("sheet_team_id"), "not_on_sheet")
        .when(col("tracked_team_id") != col("sheet_team_id"), "wrong_team")
        .when(isnull("tracked_team_id") & col("starting"), "starter_not_tracked")
    )
    return (
        tracked_players.join(
            roster.withColumnRenamed("team_id", "sheet_team_id"),
            list(MATCH_PERSON_KEY),
            "full",
        )
        .select(
            *MATCH_PERSON_KEY,
            issue.alias("issue"),
            "tracked_team_id",
            "sheet_team_id",
            zeroifnull("n_frames").alias("n_frames"),
        )
        .filter("issue IS NOT NULL")
        .join(common_matches, "match_id", "left_semi")
    )
