"""Counts and lists of the logged events, plays and shots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
    when,
    zeroifnull,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import bucket_index
from pitchflow.operators.blocks import time_block
from pitchflow.operators.events import (
    FLATTEN_DEPTH,
    LOCATION_COLUMNS,
    PLAY_ORDER,
    PLAY_PATHS,
    get_shot_or_penalty,
    event_type,
    to_flat_column_name,
    play_contexts_sql,
)
from pitchflow.operators.lookups import match_teams
from pitchflow.operators.ranking import add_row_numbers
from pitchflow.sources.event_schema import EVENT_TYPES, SHOT
from pitchflow.sources.fields import field_or_null, iter_leaf_fields

_EVENTS_PER_BLOCK = 100_000


def count_event_types(events: DataFrame) -> DataFrame:
    """The number of events of each type, and of plays in each context."""
    combinations = events.groupBy(
        array(event_type(events)).alias("event_type"),
        expr(play_contexts_sql(events, PLAY_PATHS)).alias("play_context"),
    ).count()
    return (
        combinations.unpivot(
            "count", ["event_type", "play_context"], "dimension", "labels"
        )
        .select("dimension", explode("labels").alias("label"), "count")
        .filter("label IS NOT NULL OR dimension = 'event_type'")
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("n_rows"))
    )


def list_phase_plays(plays: DataFrame) -> DataFrame:
    """Each match's plays that have a possession phase, numbered in the order of that phase."""
    listed = plays.filter("ball_possession_phase IS NOT NULL").select(
        "match_id",
        "event_id",
        "event_time",
        "play_context",
        "player",
        "team",
        "ball_possession_phase",
        "evaluation",
        "play_origin",
        "height",
        "distance",
    )
    order = ["ball_possession_phase", "event_id", "play_context"]
    block = struct(
        "ball_possession_phase", bucket_index(col("event_id"), _EVENTS_PER_BLOCK)
    )
    return add_row_numbers(listed, ["match_id"], order, block, "list_no")


def list_passes(plays: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Each match's passes that have a direction, numbered in time order."""
    listed = plays.filter("pass_direction IS NOT NULL").select(
        "match_id",
        "event_id",
        "event_time",
        "play_context",
        "player",
        "recipient",
        "team",
        "evaluation",
        "x_source_position",
        "y_source_position",
        "x_position",
        "y_position",
        "play_origin",
        "height",
        "distance",
        "pass_direction",
        "pass_one_two",
        "pass_free_kick_layup",
    )
    return add_row_numbers(
        listed, ["match_id"], PLAY_ORDER, time_block("event_time", config), "list_no"
    )


def list_shots(events: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Each match's shots in time order, with goal chance, assist and outcome. Penalties are not listed."""
    columns = (
        f"{field_or_null(events.schema, ('detail', 'ShotAtGoal', *path), data_type)} "
        f"AS {to_flat_column_name(('ShotAtGoal', *path))}"
        for path, data_type in iter_leaf_fields(SHOT, FLATTEN_DEPTH - 1)
    )
    deciding_types = EVENT_TYPES[EVENT_TYPES.index("ShotAtGoal") :]
    shots = events.filter(
        event_type(events, deciding_types) == "ShotAtGoal"
    ).selectExpr(*LOCATION_COLUMNS, *columns)
    return add_row_numbers(
        shots,
        ["match_id"],
        ["event_time", "event_id"],
        time_block("event_time", config),
        "list_no",
    )


def team_shooting(events: DataFrame, match_info: DataFrame) -> DataFrame:
    """Each team's shots, goals and expected goals in each match, for and against, penalties included."""
    totals = (
        events.withColumn("shot", get_shot_or_penalty(events))
        .selectExpr(
            "event_id", "match_id", "shot.team AS shooter", "shot.scored", "shot.chance"
        )
        .filter("shooter IS NOT NULL")
        .distinct()
        .groupBy("match_id", "shooter")
        .agg(
            count("*").alias("shots"),
            count_if("scored").alias("goals"),
            F.sum("chance").alias("xg"),
        )
    )
    figures = (
        zeroifnull(F.sum(when(col("shooter") == col(side), col(figure)))).alias(
            figure + suffix
        )
        for side, suffix in (("team_id", ""), ("opponent_id", "_against"))
        for figure in ("shots", "goals", "xg")
    )
    sides = match_teams(match_info)
    return sides.join(totals, "match_id", "left").groupBy(*sides.columns).agg(*figures)
