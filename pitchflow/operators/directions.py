"""Infer each team's attacking direction from player positions just after kick-off."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import in_frame_ranges, get_kickoff_ranges
from pitchflow.functions.entities import possession_team_id, is_ball
from pitchflow.functions.geometry import x_attacking
from pitchflow.functions.rounding import round_half_up
from pitchflow.operators.lookups import (
    MATCH_CONTEXT_COLUMNS,
    estimate_context_bytes,
    lookup_by_key,
    filter_to_match_teams,
)
from pitchflow.operators.positions import SECTION_KEY

SIDES = ("home", "guest")
TEAM_HALF_KEYS = (*SECTION_KEY, "team_id")

_DIRECTIONS_PER_MATCH = 4


def is_opening_frame(config: Config = DEFAULT) -> Column:
    """Return a predicate for the opening frames of each half, which are used to infer attacking directions."""
    conditions = (
        (col("game_section") == half)
        & col("frame_id").between(start, start + config.opening_span)
        for half, start in config.half_starts.items()
    )
    return reduce(operator.or_, conditions)


def compute_opening_positions(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute each player's mean position over the opening frames of each half."""
    mean_positions = _mean_position(
        positions.filter(is_opening_frame(config)), [*TEAM_HALF_KEYS, "person_id"]
    )
    return filter_to_match_teams(mean_positions, match_info, config)


def compute_team_centroids(
    positions: DataFrame,
    match_info: DataFrame,
    span: int = 500,
    config: Config = DEFAULT,
) -> DataFrame:
    """Compute each team's mean position from each kick-off until `span` frames later."""
    centroids = _mean_position(
        positions.filter(in_frame_ranges(get_kickoff_ranges(span, config))),
        TEAM_HALF_KEYS,
    )
    return filter_to_match_teams(centroids, match_info, config)


def infer_goalkeeper(opening_positions: DataFrame) -> DataFrame:
    """Select the `compute_opening_positions` row farthest from the halfway line, per team and half.

    Means are rounded to six decimals so that floating-point summation order cannot affect the result.
    Ties are broken by the lowest `person_id`.
    """
    depth = round_half_up(F.abs("avg_x"), 6)
    player_columns = [
        column for column in opening_positions.columns if column not in TEAM_HALF_KEYS
    ]
    keeper = min_by(
        struct(*player_columns), struct(depth.isNull(), -depth, "person_id")
    )
    return (
        opening_positions.groupBy(*TEAM_HALF_KEYS)
        .agg(keeper.alias("keeper"))
        .select(*TEAM_HALF_KEYS, "keeper.*")
    )


def attack_directions(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Infer the attacking direction per team and half: +1 if the goalkeeper starts at negative x, otherwise -1."""
    return infer_goalkeeper(
        compute_opening_positions(positions, match_info, config)
    ).select(
        *TEAM_HALF_KEYS,
        when(round_half_up(col("avg_x"), 10) < 0, 1)
        .otherwise(-1)
        .alias("attacking_direction"),
        col("avg_x").alias("gk_avg_x"),
    )


def attach_direction(
    df: DataFrame,
    positions: DataFrame,
    match_info: DataFrame,
    config: Config = DEFAULT,
    team: str = "team_id",
) -> DataFrame:
    """Add the `attacking_direction` that `positions` show for the team in each row's `team` column."""
    directions = attack_directions(positions, match_info, config).select(
        "match_id", "game_section", col("team_id").alias(team), "attacking_direction"
    )
    lookup_bytes = _DIRECTIONS_PER_MATCH * estimate_context_bytes(match_info)
    return lookup_by_key(
        df, directions, ["match_id", "game_section", team], lookup_bytes, config
    )


def attach_orientation(
    df: DataFrame, positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Add the match context and the `home_direction` and `guest_direction` for each row's half.

    All columns come from one lookup table, so `df` is joined only once, even above the broadcast threshold.
    """
    context = match_info.select("match_id", *MATCH_CONTEXT_COLUMNS)
    map_entry = struct("game_section", "attacking_direction")
    direction_maps = {
        side: map_from_entries(
            collect_list(when(col("team_id") == col(f"{side}_team_id"), map_entry))
        )
        for side in SIDES
    }
    lookup = (
        context.join(
            attack_directions(positions, match_info, config), "match_id", "left"
        )
        .groupBy(*context.columns)
        .agg(
            *(
                direction_map.alias(f"{side}_direction")
                for side, direction_map in direction_maps.items()
            )
        )
    )
    joined = lookup_by_key(
        df,
        lookup,
        ["match_id"],
        _DIRECTIONS_PER_MATCH * estimate_context_bytes(match_info),
        config,
    )
    return joined.withColumns(
        {
            f"{side}_direction": try_element_at(f"{side}_direction", "game_section")
            for side in SIDES
        }
    )


def get_team_direction(team: Column, prefix: str = "") -> Column:
    """Return a team's direction from the `attach_orientation` columns, or null if it is not in the match."""
    home_direction, guest_direction = (
        col(f"{prefix}{side}_direction") for side in SIDES
    )
    return when(team == col("home_team_id"), home_direction).when(
        team == col("guest_team_id"), guest_direction
    )


def with_attacking_x(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Orient each position's x along its team's attacking direction. The ball uses the team in possession."""
    effective_team = when(
        is_ball(), possession_team_id(col("ball_possession"))
    ).otherwise(col("team_id"))
    direction = get_team_direction(effective_team)
    return attach_orientation(positions, positions, match_info, config).select(
        "match_id",
        "game_section",
        "frame_id",
        "team_id",
        "person_id",
        "x",
        effective_team.alias("effective_team_id"),
        direction.alias("attacking_direction"),
        x_attacking(col("x"), direction).alias("x_attacking"),
    )


def _mean_position(positions: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return positions.groupBy(*group_keys).agg(
        avg("x").alias("avg_x"), avg("y").alias("avg_y"), count("*").alias("n_rows")
    )
