"""The state of play in every frame: silver's metrics straight from the raw positions.

This is the short way for jobs that store no layers. `frame_states` scans the positions once and nests them by
frame. Jobs that use no metric of the players take `ball_states`, which shuffles only the ball and the
presence masks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sort_array, struct, transform

from pitchflow.config import BALL, DEFAULT, Config
from pitchflow.functions import entities, geometry
from pitchflow.operators.blocks import size_block_partitions
from pitchflow.operators.directions import SIDES
from pitchflow.operators.frames import (
    FRAME_KEY,
    ball_column,
    nest_frames,
    nest_frames_by_block,
    add_attack_directions,
    add_previous_frame,
)
from pitchflow.operators.positions import filter_entities
from pitchflow.operators.presence import get_team_presence
from pitchflow.operators.silver import add_side_metrics, add_team_metrics

_BALL_COLUMNS = ("x", "y", "speed", "distance", "ball_possession", "ball_status")
_PLAYERS_TYPE = "array<struct<x_norm: double, speed: double, distance: double>>"
_CONTINUED_ENTITIES_SQL = "if(size(newcomers) = 0, entities, filter(entities, e -> NOT array_contains(newcomers, e.person_id)))"


def frame_states(
    positions: DataFrame,
    match_info: DataFrame,
    config: Config = DEFAULT,
    *,
    measures: Sequence[str] = ("speed", "distance"),
    whole_team: bool = False,
    openings: DataFrame | None = None,
) -> DataFrame:
    """One row per frame that follows another, with its `teams`, `ball`, `home_players` and `guest_players`.

    As in bronze, an entity counts only if it was also tracked one frame earlier. Players come deepest
    first, with `person_id` and `x_norm`.

    Args:
        measures: Further raw columns to keep for each player; `y` becomes `y_norm`.
        whole_team: Whether to keep all players, not just the two deepest that the metrics need.
        openings: The positions that show the directions, if `positions` are only a part of their halves.
    """
    config = size_block_partitions(positions, config)
    frames = nest_frames_by_block(
        filter_entities(positions, "non_referee"),
        ("x", *measures),
        _BALL_COLUMNS,
        config,
    )
    openings = positions if openings is None else openings
    oriented = add_attack_directions(
        frames, col("entities.team_id"), openings, match_info, config
    )
    followed = (
        _add_tracked_ball(oriented, ["entities"], config)
        .selectExpr(
            "*",
            "array_except(entities.person_id, prev_entities.person_id) AS newcomers",
        )
        # Coming out of a generator, the entities are not sifted again for each expression that uses them.
        .selectExpr(
            "* EXCEPT (entities)",
            f"explode(array({_CONTINUED_ENTITIES_SQL})) AS entities",
        )
        .selectExpr(
            "*",
            "array_distinct(entities.team_id) AS teams",
            f"if(array_contains(entities.team_id, '{BALL}'), tracked_ball, NULL) AS ball",
            *(
                f"nvl2(pitch_x, if({side}_direction = 1, 1D, -1D), NULL) AS {side}_sign"
                for side in SIDES
            ),
        )
    )
    return followed.withColumns(
        {
            f"{side}_players": _sorted_side_players(side, measures, whole_team)
            for side in SIDES
        }
    )


def build_ball_states(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """`frame_states` with null for the players. The presence masks tell which teams are tracked and continue."""
    balls = nest_frames(filter_entities(positions, "ball"), (), _BALL_COLUMNS).drop(
        "entities"
    )
    frames = get_team_presence(filter_entities(positions, "non_referee")).join(
        balls.hint("merge"), list(FRAME_KEY), "left"
    )
    oriented = add_attack_directions(
        frames, col("tracked_teams"), positions, match_info, config
    )
    return _add_tracked_ball(oriented, [], config).selectExpr(
        "*",
        f"if(array_contains(teams, '{BALL}'), tracked_ball, NULL) AS ball",
        *(f"CAST(NULL AS {_PLAYERS_TYPE}) AS {side}_players" for side in SIDES),
    )


def build_team_states(frames: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Silver's rows and metrics from `frame_states`: a row for each club and one for the ball."""
    teams = frames.withColumn("team_id", explode("teams")).selectExpr(
        "*",
        "CASE team_id WHEN home_team_id THEN home_players WHEN guest_team_id THEN guest_players END AS players",
    )
    return add_team_metrics(teams, config)


def build_possession_states(frames: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """From `frame_states`, the silver row of the team on the ball, with its opponent's metrics beside it."""
    code = col("ball.ball_possession")
    sides = {
        "play_state": entities.play_state(col("ball.ball_status")),
        "has_possession": lit(True),
    }
    for name in ("team_id", "players"):
        home = col(f"home_{name}")
        guest = col(f"guest_{name}")
        sides[name] = entities.select_by_possession(code, home, guest)
        sides[f"opponent_{name}"] = entities.select_by_possession(code, guest, home)
    held = (
        frames.withColumns(sides)
        .filter("array_contains(teams, team_id)")
        .selectExpr(
            "*",
            "if(array_contains(teams, opponent_team_id), opponent_team_id, NULL) AS opponent_id",
            "if(array_contains(teams, opponent_team_id), ball, NULL) AS opponent_ball",
        )
    )
    return add_side_metrics(held, {"": lit(True), "opponent_": lit(False)}, config)


def _add_tracked_ball(
    oriented: DataFrame, also_previous: Sequence[str], config: Config
) -> DataFrame:
    """The frames that follow another, with the ball's readings, zone and previous place as `tracked_ball`."""
    turned = {
        ball_column(f"{axis}_norm"): geometry.normalize(
            col(ball_column(axis)), col(f"pitch_{axis}"), col("ball_direction")
        )
        for axis in "xy"
    }
    remembered = ("x", "y", "x_norm", "y_norm")
    ball = struct(
        *(
            expr(f"{ball_column(name)} AS {name}")
            for name in (*_BALL_COLUMNS, "x_norm", "y_norm")
        ),
        *(expr(f"prev_{ball_column(name)} AS prev_{name}") for name in remembered),
        geometry.zone_id_at(*map(col, turned), config).alias("zone_id"),
    )
    followed = add_previous_frame(
        oriented.withColumns(turned),
        [*map(ball_column, remembered), *also_previous],
        config,
    )
    return followed.withColumn("tracked_ball", ball)


def _sorted_side_players(
    side: str, measures: Sequence[str], whole_team: bool
) -> Column:
    """The players of the home or guest side, by depth and id.

    They are sorted by their signed x, which orders like `x_norm`, and only those kept are normalised.
    """

    def field(entity: Column, name: str) -> Column:
        if name not in ("x", "y"):
            return entity[name].alias(name)
        extent = col(f"pitch_{name}")
        direction = col(f"{side}_direction")
        return geometry.normalize(entity[name], extent, direction).alias(f"{name}_norm")

    def player(entry: Column) -> Column:
        return struct(
            *(field(entry["entity"], name) for name in ("person_id", "x", *measures))
        )

    def sortable(entity: Column) -> Column:
        return struct(
            geometry.depth_sort_key(entity["x"] * col(f"{side}_sign")),
            entity.alias("entity"),
        )

    by_depth = sort_array(
        transform(expr(f"filter(entities, e -> e.team_id = {side}_team_id)"), sortable)
    )
    return transform(by_depth if whole_team else F.slice(by_depth, 1, 2), player)
