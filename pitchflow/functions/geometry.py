"""Pitch geometry: attack-relative coordinates, the nine zones and progress toward goal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    get,
    lit,
    nullifzero,
    sqrt,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.rounding import round_half_up

# Zone labels from the attacking team's perspective. A zone's id is its 1-based index in ZONES.
THIRDS = ("first-third", "second-third", "final-third")
LANES = ("left", "centre", "right")
ZONES = tuple(f"{third}_{lane}" for third in THIRDS for lane in LANES)

_ZONE_ARRAY = "array({})".format(", ".join(f"'{zone}'" for zone in ZONES))


def x_attacking(x: Column, direction: Column) -> Column:
    """Return the signed distance in metres from the halfway line, positive toward the opponent's goal."""
    return x * direction


def normalize(offset: Column, extent: Column, direction: Column) -> Column:
    """Convert an offset from the centre spot to metres from the team's own corner, along one axis.

    Any direction other than +1, including null, flips the axis.
    """
    return round_half_up(
        extent / 2 + when(direction == 1, offset).otherwise(-offset), 2
    )


def length(dx: Column, dy: Column) -> Column:
    """Return the unrounded Euclidean length of a 2D vector."""
    return sqrt(dx * dx + dy * dy)


def distance(
    x: Column, y: Column, to_x: Column | float, to_y: Column | float
) -> Column:
    """Return the Euclidean distance between two points, rounded to the nearest centimetre."""
    return round_half_up(length(x - to_x, y - to_y), 2)


def zone_id_at(x_norm: Column, y_norm: Column, config: Config = DEFAULT) -> Column:
    """Return the id of the zone containing a point.

    Points on a boundary fall in the higher cell, points off the pitch are clamped to the nearest cell,
    and a null coordinate maps to the last cell on its axis.
    """

    def cell_index(value: Column, extent: float) -> Column:
        return when(value < extent / 3, 0).when(value < 2 * extent / 3, 1).otherwise(2)

    return (
        cell_index(x_norm, config.grid_length) * len(LANES)
        + cell_index(y_norm, config.grid_width)
        + 1
    )


def zone_label(zone: Column) -> Column:
    """The label of a zone id, such as `final-third_centre` for 8."""
    return get(expr(_ZONE_ARRAY), zone - 1)


def zone_id(label: Column) -> Column:
    """Return the id for a zone label, or null for an unknown label."""
    return nullifzero(array_position(expr(_ZONE_ARRAY), label)).cast("int")


def pitch_zone(x_norm: Column, y_norm: Column, config: Config = DEFAULT) -> Column:
    """Return the label of the zone containing a point."""
    return zone_label(zone_id_at(x_norm, y_norm, config))


def mirror_zone(zone: Column) -> Column:
    """Return the zone id from the opponent's perspective, flipping both the third and the lane."""
    return len(ZONES) + 1 - zone


def possession_zone(ball_zone: Column, is_attacking: Column) -> Column:
    """Return the ball's zone label from a team's perspective, mirrored unless the team is attacking."""
    return zone_label(when(is_attacking, ball_zone).otherwise(mirror_zone(ball_zone)))


def ball_distance_to_goal(
    x_norm: Column, y_norm: Column, is_attacking: Column, config: Config = DEFAULT
) -> Column:
    """Return the ball's distance to a team's target goal. Coordinates are relative to the team in possession."""
    goal_x = when(is_attacking, config.grid_length).otherwise(0.0)
    return distance(x_norm, y_norm, goal_x, config.grid_width / 2)


def proximity_weight(goal_distance: Column) -> Column:
    """Return an inverse-distance weight that reaches 1 at the goal, so progress near the goal counts most."""
    return round_half_up(1.0 / (goal_distance + 1.0), 4)


def frame_score(weight: Column, previous_weight: Column) -> Column:
    """Return the change in proximity weight over one frame, positive as the ball approaches the goal."""
    return round_half_up(weight - previous_weight, 6)


def depth_sort_key(x_norm: Column) -> Column:
    """Return a sort key that orders players by distance from their own goal line, nulls last."""
    return coalesce(x_norm, lit(float("inf")))


def offside_line(sorted_players: Column) -> Column:
    """Return the `x_norm` of a team's second-deepest player, or null if there are fewer than two players."""
    return get(sorted_players, 1)["x_norm"]
