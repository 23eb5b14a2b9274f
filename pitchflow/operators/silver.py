"""The silver layer: one row per frame for each team and for the ball, with the state of play."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    get,
    sort_array,
    struct,
    try_divide,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions import entities, geometry
from pitchflow.functions.rounding import round_half_up
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    ensure_block_partitioning,
    per_frame_window,
)
from pitchflow.operators.frames import FRAME_KEY
from pitchflow.operators.lookups import attach_match_context
from pitchflow.operators.positions import filter_entities

TEAM_FRAME_KEY = ("match_id", "team_id", "frame_id", "game_section", "timestamp")

# Struct fields of the `players` array, and output columns of the silver table.
PLAYER_FIELDS = (
    "person_id",
    "x",
    "y",
    "z",
    "speed",
    "distance",
    "acceleration",
    "x_norm",
    "y_norm",
    "ball_distance",
    "attacking_direction",
    "ball_possession",
    "ball_status",
    "prev_x",
    "prev_y",
    "prev_speed",
    "prev_ball_distance",
    "prev_x_norm",
    "prev_y_norm",
    "pitch_zone",
    "zone_id",
)
SILVER_COLUMNS = (
    *TEAM_FRAME_KEY,
    "players",
    "offside_line",
    "offside_line_perc",
    "play_state",
    "has_possession",
    "possession_zone",
    "ball_distance_target",
    "prev_ball_distance_target",
    "weight_ball_distance_target",
    "prev_weight_ball_distance_target",
    "frame_score",
)

_BALL_STATE_COLUMNS = (
    "ball_possession",
    "ball_status",
    "x_norm",
    "y_norm",
    "prev_x_norm",
    "prev_y_norm",
    "zone_id",
)


def nest_team_frames(
    bronze: DataFrame, fields: Sequence[str] = PLAYER_FIELDS, config: Config = DEFAULT
) -> DataFrame:
    """Collect rows per team and frame into `players`, sorted by depth and ID. The ball is treated as its own team."""
    entry = struct(
        geometry.depth_sort_key(col("x_norm")),
        "person_id",
        struct(*fields).alias("player"),
    )
    return (
        ensure_block_partitioning(filter_entities(bronze, "non_referee"), config)
        .withColumn("entry", entry)
        .groupBy(*FRAME_KEY, BLOCK_COLUMN, "timestamp", "team_id")
        .agg(sort_array(collect_list("entry"))["player"].alias("players"))
    )


def add_side_metrics(
    df: DataFrame, sides: Mapping[str, Column], config: Config = DEFAULT
) -> DataFrame:
    """Add the offside line, ball zone, goal distances and frame score for one or more sides.

    `sides` maps a column prefix to whether that side is attacking with the ball. Each side's metrics are
    derived from `<prefix>players` and `<prefix>ball`, and use the same prefix.
    """
    base_metrics, weights, scores = {}, {}, {}
    for side, is_attacking in sides.items():
        ball = col(f"{side}ball")
        offside_line = geometry.offside_line(col(f"{side}players"))
        base_metrics[f"{side}offside_line"] = offside_line
        base_metrics[f"{side}offside_line_perc"] = round_half_up(
            try_divide(offside_line * 100, "pitch_x"), 2
        )
        base_metrics[f"{side}possession_zone"] = geometry.possession_zone(
            ball["zone_id"], is_attacking
        )
        for lag_prefix in ("", "prev_"):
            ball_position = ball[f"{lag_prefix}x_norm"], ball[f"{lag_prefix}y_norm"]
            distance_column = f"{side}{lag_prefix}ball_distance_target"
            base_metrics[distance_column] = geometry.ball_distance_to_goal(
                *ball_position, is_attacking, config
            )
            weights[f"{side}{lag_prefix}weight_ball_distance_target"] = (
                geometry.proximity_weight(col(distance_column))
            )
        scores[f"{side}frame_score"] = geometry.frame_score(
            col(f"{side}weight_ball_distance_target"),
            col(f"{side}prev_weight_ball_distance_target"),
        )
    return df.withColumns(base_metrics).withColumns(weights).withColumns(scores)


def add_team_metrics(team_frames: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Add all silver metrics. The input must have `team_id`, `players`, `ball` and the match context columns."""
    with_state = team_frames.withColumns(
        {
            "play_state": entities.play_state(col("ball.ball_status")),
            "has_possession": entities.has_possession(col("ball.ball_possession")),
        }
    )
    return add_side_metrics(
        with_state, {"": col("has_possession") | entities.is_ball()}, config
    )


def build_team_frame_metrics(
    bronze: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Build silver from bronze in a single shuffle that also clusters the rows for writing."""
    team_frames = attach_match_context(
        nest_team_frames(bronze, config=config), match_info, config
    )
    first_entity = get("players", 0)
    ball_state = when(
        entities.is_ball(),
        struct(*(first_entity[field].alias(field) for field in _BALL_STATE_COLUMNS)),
    )
    with_ball = team_frames.withColumn(
        "ball", first(ball_state, ignorenulls=True).over(per_frame_window())
    )
    return add_team_metrics(with_ball, config).select(*SILVER_COLUMNS)
