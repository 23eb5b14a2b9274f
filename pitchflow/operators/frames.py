"""Nest positions by frame.

Most position metrics need frame-level context: the ball's location, the team in possession or the
previous frame. Positions are therefore shuffled once and nested by frame, which also deduplicates them.
Joins, sorts and windows then process one row per frame instead of one per entity (about 24 per frame).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    lag,
    struct,
    when,
)

from pitchflow.config import BALL, DEFAULT, Config
from pitchflow.functions.entities import select_by_possession, possession_team_id
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    size_block_partitions,
    split_into_blocks,
)
from pitchflow.operators.directions import attach_orientation

# `frame_id` comes first because Spark's sorter starts by comparing a prefix of the first sort key.
FRAME_KEY = ("frame_id", "match_id", "game_section")


def nest_frames(
    positions: DataFrame,
    measures: Sequence[str],
    of_ball: Sequence[str] = (),
    keys: Sequence[str] = FRAME_KEY,
) -> DataFrame:
    """Aggregate to one row per frame, with its `timestamp` and distinct `entities` (team, person and `measures`).

    The ball's value of each column in `of_ball` is also added as a top-level column, such as `frame_ball_x`.
    Spark prunes the `entities` aggregation from queries that do not use it.
    """
    # Build the struct before aggregating so that `collect_set` receives a binary row that is cheap to hash.
    with_entity = positions.withColumn(
        "entity", struct("team_id", "person_id", *measures)
    )
    return with_entity.groupBy(*keys).agg(
        F.max("timestamp").alias("timestamp"),
        collect_set("entity").alias("entities"),
        *(
            expr(
                f"max(if(team_id = '{BALL}', {column}, NULL)) AS {ball_column(column)}"
            )
            for column in of_ball
        ),
    )


def nest_frames_by_block(
    positions: DataFrame,
    measures: Sequence[str],
    of_ball: Sequence[str] = (),
    config: Config = DEFAULT,
) -> DataFrame:
    """Apply `nest_frames` within the blocks that `add_previous_frame` needs, so that both share one shuffle."""
    blocks = split_into_blocks(
        positions, size_block_partitions(positions, config), lookback=1
    )
    return nest_frames(blocks, measures, of_ball, (*FRAME_KEY, BLOCK_COLUMN))


def ball_column(column: str) -> str:
    """Return the column name that `nest_frames` uses for the ball's value of `column`."""
    return f"frame_ball_{column.removeprefix('ball_')}"


def add_attack_directions(
    frames: DataFrame,
    tracked_teams: Column,
    positions: DataFrame,
    match_info: DataFrame,
    config: Config = DEFAULT,
) -> DataFrame:
    """Add the match context and `home_direction`, `guest_direction` and `ball_direction`.

    `ball_direction` is the direction of the team in possession, or null if that team is not in `tracked_teams`.
    """
    possession_code = col(ball_column("ball_possession"))
    possession_direction = select_by_possession(
        possession_code, col("home_direction"), col("guest_direction")
    )
    ball_direction = when(
        array_contains(tracked_teams, possession_team_id(possession_code)),
        possession_direction,
    )
    return attach_orientation(frames, positions, match_info, config).withColumn(
        "ball_direction", ball_direction
    )


def add_previous_frame(
    frames: DataFrame, columns: Sequence[str], config: Config = DEFAULT
) -> DataFrame:
    """Add `prev_<column>` from the previous frame, regardless of section, and drop frames without a predecessor.

    The result is partitioned into blocks. Each block includes one lookback frame, which is dropped because
    it has no predecessor in that block. Frames from `nest_frames_by_block` are not shuffled again.
    """
    block_window = Window.partitionBy("match_id", BLOCK_COLUMN).orderBy("frame_id")
    lag_columns = {
        f"prev_{column}": lag(column).over(block_window)
        for column in ("frame_id", *columns)
    }
    blocks = (
        frames
        if BLOCK_COLUMN in frames.columns
        else split_into_blocks(frames, config, lookback=1)
    )
    return blocks.withColumns(lag_columns).filter("prev_frame_id = frame_id - 1")


def explode_with_previous(frames: DataFrame) -> DataFrame:
    """Explode to one row per entity in both `entities` and `prev_entities`, with current and previous measures."""
    measures = frames.schema["entities"].dataType.elementType.names[2:]
    prev_sql = "get(prev_entities, int(array_position(_known, entity.person_id)) - 1)"
    return (
        frames.withColumn("_known", col("prev_entities.person_id"))
        # Look up the previous entity inside the generator so it is evaluated once, however many expressions use it.
        .selectExpr(
            "*",
            f"inline(transform(entities, entity -> struct(entity AS _now, {prev_sql} AS _before)))",
        )
        .filter("_before IS NOT NULL")
        .selectExpr(
            "*",
            "_now.*",
            *(f"_before.{measure} AS prev_{measure}" for measure in measures),
        )
    )
