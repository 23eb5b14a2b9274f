"""Align event data with tracking data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    count,
    count_if,
    isnull,
    last,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from pitchflow.config import BALL, DEFAULT, REFEREE, Config
from pitchflow.functions.clock import MICROS_PER_SECOND, bucket_index
from pitchflow.functions.geometry import distance
from pitchflow.operators.blocks import BLOCK_COLUMN, overlapping_blocks, time_block
from pitchflow.operators.events import (
    COMPLETED,
    get_detail_attribute,
    extract_distinct_plays,
)
from pitchflow.operators.frames import nest_frames
from pitchflow.operators.gold import STAGE_KEY
from pitchflow.operators.lookups import prefilter_by_keys
from pitchflow.operators.positions import get_ball_positions
from pitchflow.session import materialize

PRESSURE_RADIUS = 5.0

_STAGE_BUCKET_FRAMES = 100


def events_at_frames(
    events: DataFrame,
    positions: DataFrame,
    tolerance_seconds: float = 1.0,
    config: Config = DEFAULT,
) -> DataFrame:
    """Attach the latest ball frame at or before each event, if it is within the tolerance.

    This as-of join avoids generating event-frame pairs: it unions events and frames, orders them by time
    within each block, and forward-fills the latest frame.
    """
    tolerance_micros = round(tolerance_seconds * MICROS_PER_SECOND)
    frame_micros = unix_micros("timestamp")
    ball_frames = get_ball_positions(positions).select(
        "match_id",
        overlapping_blocks(
            frame_micros, config.block_seconds * MICROS_PER_SECOND, tolerance_micros
        ).alias(BLOCK_COLUMN),
        frame_micros.alias("at"),
        struct(
            frame_micros.alias("at"),
            "frame_id",
            col("x").alias("ball_x"),
            col("y").alias("ball_y"),
            "ball_possession",
            "ball_status",
        ).alias("ball"),
    )
    distinct_events = (
        events.select("event_id", "match_id", "event_time", "calculated_frame")
        .distinct()
        .withColumns(
            {
                BLOCK_COLUMN: time_block("event_time", config),
                "at": unix_micros("event_time"),
            }
        )
    )
    forward_fill_window = (
        Window.partitionBy("match_id", BLOCK_COLUMN)
        .orderBy("at", asc_nulls_last("ball.frame_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        distinct_events.unionByName(ball_frames, allowMissingColumns=True)
        .withColumn("ball", last("ball", ignorenulls=True).over(forward_fill_window))
        .filter("event_id IS NOT NULL")
        .withColumn(
            "ball",
            when(
                col("at") - col("ball.at") <= tolerance_micros,
                col("ball").dropFields("at"),
            ),
        )
        .selectExpr(
            "event_id",
            "match_id",
            "event_time",
            "ball.*",
            "ball.frame_id - calculated_frame AS frame_drift",
        )
    )


def plays_per_stage(stages: DataFrame, events: DataFrame) -> DataFrame:
    """Count plays and shots per stage, with a separate count of plays attributed to the opponent.

    Actions are pre-aggregated per frame. The range join then runs as an equi-join on small frame buckets.
    """
    plays = extract_distinct_plays(
        events, "match_id", "calculated_frame", "team", "evaluation"
    )
    shots = events.select(
        "event_id",
        "match_id",
        "calculated_frame",
        get_detail_attribute(events, "ShotAtGoal", "_Team").alias("team"),
    ).distinct()
    action_counts = (
        plays.unionByName(shots, allowMissingColumns=True)
        .filter("team IS NOT NULL AND calculated_frame IS NOT NULL")
        .groupBy(col("match_id").alias("logged_match"), "calculated_frame", "team")
        .agg(
            count("play_context").alias("plays"),
            count_if(col("evaluation") == COMPLETED).alias("completed"),
            count_if(isnull("play_context")).alias("shots"),
        )
    )
    start_frame = col("start_frame")
    end_frame = col("end_frame")
    event_frame = col("calculated_frame")
    bucketed_stages = stages.withColumn(
        "bucket",
        overlapping_blocks(start_frame, _STAGE_BUCKET_FRAMES, end_frame - start_frame),
    )
    join_condition = (
        (col("match_id") == col("logged_match"))
        & (col("bucket") == bucket_index(event_frame, _STAGE_BUCKET_FRAMES))
        & event_frame.between(start_frame, end_frame)
    )
    is_own_team = col("team") == col("team_id")

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    return (
        bucketed_stages.join(action_counts.hint("merge"), join_condition, "left")
        .groupBy(*STAGE_KEY, "team_id", "possession_zone")
        .agg(
            sum_if("plays", is_own_team).alias("n_plays"),
            sum_if("completed", is_own_team).alias("n_completed"),
            sum_if("plays", ~is_own_team).alias("n_other_team_plays"),
            sum_if("shots", is_own_team).alias("n_shots"),
        )
    )


def compute_pass_pressure(
    events: DataFrame, positions: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Find the nearest opponent and count nearby opponents for each play whose passer is tracked in that frame."""
    plays = materialize(
        extract_distinct_plays(
            events, "match_id", "calculated_frame", "player", "evaluation"
        ).withColumnRenamed("calculated_frame", "frame_id")
    )
    join_keys = ["frame_id", "match_id"]
    filtered_positions = prefilter_by_keys(
        positions.dropna(subset=["x", "y"]), plays.select(*join_keys), config
    )
    nested_frames = nest_frames(filtered_positions, ["x", "y"], keys=join_keys)
    passer = col("passer")

    def is_opponent(entity: Column) -> Column:
        return ~entity["team_id"].isin(BALL, REFEREE, passer["team_id"])

    def to_distance_struct(entity: Column) -> Column:
        distance_to_passer = distance(
            entity["x"], entity["y"], passer["x"], passer["y"]
        )
        return struct(
            distance_to_passer.alias("gap"), entity["person_id"].alias("person_id")
        )

    return (
        plays.join(nested_frames.hint("merge"), join_keys)
        .filter("array_contains(entities.person_id, player)")
        .withColumn(
            "passer",
            F.filter("entities", lambda entity: entity["person_id"] == col("player"))[
                0
            ],
        )
        .withColumn(
            "opponents",
            transform(F.filter("entities", is_opponent), to_distance_struct),
        )
        .select(
            *plays.columns,
            array_min("opponents")["person_id"].alias("nearest_opponent"),
            array_min("opponents.gap").alias("nearest_distance"),
            size(F.filter("opponents.gap", lambda dist: dist <= PRESSURE_RADIUS))
            .cast("long")
            .alias("n_within_5m"),
        )
    )
