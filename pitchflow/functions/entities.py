"""Column expressions for entity type (ball, referee or player), possession and play state."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from pitchflow.config import ALIVE, BALL, GUEST, HOME, REFEREE

# The two values of `play_state`.
ACTIVE = "active"
INTERRUPTION = "interruption"


def is_ball() -> Column:
    """Return whether the row represents the ball."""
    return col("team_id") == BALL


def is_referee() -> Column:
    """Return whether the row represents a referee."""
    return col("team_id") == REFEREE


def is_player() -> Column:
    """Return whether the row represents a player."""
    return ~col("team_id").isin(BALL, REFEREE)


def entity_type() -> Column:
    """Classify the row as `ball`, `referee` or `player`."""
    return when(is_ball(), "ball").when(is_referee(), "referee").otherwise("player")


def select_by_possession(
    ball_possession: Column, home_value: Column, guest_value: Column
) -> Column:
    """Return `home_value` or `guest_value` based on the possession code, or null for an unknown code."""
    return when(ball_possession == HOME, home_value).when(
        ball_possession == GUEST, guest_value
    )


def possession_team_id(ball_possession: Column) -> Column:
    """Return the id of the team in possession. Requires the `home_team_id` and `guest_team_id` columns."""
    return select_by_possession(
        ball_possession, col("home_team_id"), col("guest_team_id")
    )


def has_possession(ball_possession: Column) -> Column:
    """Return whether the row's team is in possession. Never null."""
    return coalesce(col("team_id") == possession_team_id(ball_possession), lit(False))


def play_state(ball_status: Column) -> Column:
    """Return `active` if the ball is in play, or `interruption` for any other status, including null."""
    return when(ball_status == ALIVE, ACTIVE).otherwise(INTERRUPTION)


def is_active() -> Column:
    """Return whether the row's `play_state` is `active`."""
    return col("play_state") == ACTIVE
