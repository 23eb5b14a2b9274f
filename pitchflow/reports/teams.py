"""Team reports from frame-level data: shape, defensive line, momentum and zone occupancy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile,
    size,
    try_divide,
    when,
    zeroifnull,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.entities import is_active, is_ball, is_player, is_referee
from pitchflow.functions.geometry import normalize, pitch_zone, zone_id_at
from pitchflow.functions.rounding import from_fixed_point, percentage, to_fixed_point
from pitchflow.operators.blocks import BLOCK_COLUMN, frame_block, split_into_blocks
from pitchflow.operators.positions import SECTION_KEY, filter_entities


def compute_zone_occupancy(bronze: DataFrame) -> DataFrame:
    """Count entity-frames per zone by entity type.

    `n_unplaced` counts the rows that default to the zone because a coordinate is null.
    """
    return bronze.groupBy("zone_id", "pitch_zone").agg(
        count("*").alias("n_rows"),
        count_if(is_player()).alias("n_player"),
        count_if(is_ball()).alias("n_ball"),
        count_if(is_referee()).alias("n_referee"),
        count_if(isnull("x_norm") | isnull("y_norm")).alias("n_unplaced"),
    )


def compute_player_zone_occupancy(
    bronze: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Count player-frames per zone for `raw` and `normalised` coordinates, to show the effect of normalization."""
    zones = filter_entities(bronze, "player").select(
        pitch_zone(col("x"), col("y"), config).alias("raw"),
        pitch_zone(col("x_norm"), col("y_norm"), config).alias("normalised"),
    )
    return (
        zones.unpivot([], zones.columns, "coordinates", "pitch_zone")
        .groupBy("coordinates", "pitch_zone")
        .agg(count("*").alias("n_rows"))
    )


def outfield_players(players: Column) -> Column:
    """Return a team's players with coordinates, excluding the deepest, who is assumed to be the goalkeeper."""
    return F.filter(
        players, lambda player, index: (index > 0) & _has_coordinates(player)
    )


def compute_team_shape(silver: DataFrame) -> DataFrame:
    """Compute each team's mean outfield height, length and width in live play, in and out of possession."""
    outfield_coords = (
        filter_entities(silver, "non_ball")
        .filter(is_active())
        .withColumn("outfield", outfield_players(col("players")))
        .selectExpr(
            *SECTION_KEY,
            "team_id",
            "has_possession",
            "outfield.x_norm AS xs",
            "outfield.y_norm AS ys",
        )
    )
    has_enough_players = size("xs") >= 2
    height = try_divide(aggregate("xs", lit(0.0), lambda acc, x: acc + x), size("xs"))
    return (
        outfield_coords.groupBy(*SECTION_KEY, "team_id", "has_possession")
        .agg(
            count_if(has_enough_players).alias("n_frames"),
            avg(when(has_enough_players, height)).alias("avg_height"),
            avg(when(has_enough_players, array_max("xs") - array_min("xs"))).alias(
                "avg_length"
            ),
            avg(when(has_enough_players, array_max("ys") - array_min("ys"))).alias(
                "avg_width"
            ),
        )
        .filter("n_frames > 0")
    )


def compute_defensive_line_by_zone(possession_states: DataFrame) -> DataFrame:
    """Compute each team's offside line height when out of possession in live play, grouped by the ball's zone.

    `possession_states` contains the rows of the team in possession with their opponent context. Lines are whole
    centimetres, so the exact median comes from a histogram whose size does not grow with the number of frames.
    """
    histogram = (
        possession_states.filter(is_active() & isnotnull("opponent_offside_line"))
        .groupBy(
            col("opponent_id").alias("team_id"),
            col("opponent_possession_zone").alias("possession_zone"),
            "match_id",
            col("opponent_offside_line").alias("line"),
        )
        .agg(count("*").alias("frames"))
    )
    return histogram.groupBy("team_id", "possession_zone").agg(
        F.sum("frames").alias("n_frames"),
        count_distinct("match_id").alias("n_matches"),
        (F.sum(col("line") * col("frames")) / F.sum("frames")).alias(
            "avg_offside_line"
        ),
        percentile("line", 0.5, col("frames")).alias("median_offside_line"),
    )


def compute_zone_overloads(
    possession_states: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compare attacker and defender counts in the ball's zone during live play, per team and zone.

    `possession_states` comes from `build_possession_states` over frames that include `y`. Frames require ball
    coordinates and a tracked opponent. Both teams are normalized with the ball's direction, so the zone is the
    same physical area for all players, regardless of attacking direction or pitch size.
    """

    def count_players_in_ball_zone(team_column: str) -> Column:
        def is_in_ball_zone(entity: Column) -> Column:
            x, y = (
                normalize(entity[axis], col(f"pitch_{axis}"), col("ball_direction"))
                for axis in "xy"
            )
            is_eligible = (entity["team_id"] == col(team_column)) & isnotnull(x + y)
            return is_eligible & (zone_id_at(x, y, config) == col("ball.zone_id"))

        return size(F.filter("entities", is_in_ball_zone))

    player_counts = {
        "own": count_players_in_ball_zone("team_id"),
        "other": count_players_in_ball_zone("opponent_id"),
    }
    return (
        possession_states.filter(
            is_active() & _has_coordinates(col("ball")) & isnotnull("opponent_id")
        )
        .withColumns(player_counts)
        .groupBy("team_id", "possession_zone")
        .agg(
            count("*").alias("n_frames"),
            avg("own").alias("avg_attackers"),
            avg("other").alias("avg_defenders"),
            percentage(count_if(col("own") > col("other")), count("*")).alias(
                "overload_pct"
            ),
        )
    )


def rolling_momentum(
    silver: DataFrame, window_seconds: int = 5, config: Config = DEFAULT
) -> DataFrame:
    """Compute live possession and progress toward goal over the trailing `window_seconds`, per team and frame.

    Each metric is the difference of two running totals, so its cost does not depend on the window size.
    """
    window_frames = window_seconds * config.frames_per_second
    has_live_possession = col("has_possession") & is_active()
    frames = filter_entities(silver, "non_ball").select(
        *SECTION_KEY,
        "frame_id",
        "team_id",
        has_live_possession.cast("int").alias("held"),
        when(has_live_possession, to_fixed_point(col("frame_score"))).alias("gain"),
    )
    team_window = Window.partitionBy(
        "match_id", BLOCK_COLUMN, "game_section", "team_id"
    ).orderBy("frame_id")

    def rolling_total(agg_expr: Column) -> Column:
        running_total = agg_expr.over(
            team_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        total_before_window = agg_expr.over(
            team_window.rangeBetween(Window.unboundedPreceding, -window_frames)
        )
        return zeroifnull(running_total) - zeroifnull(total_before_window)

    metrics = {
        "span_frames": rolling_total(count("*")),
        "held_frames": rolling_total(F.sum("held")),
        "momentum": from_fixed_point(rolling_total(F.sum("gain"))),
    }
    return (
        split_into_blocks(frames, config, lookback=window_frames - 1)
        .withColumns(metrics)
        .filter(col(BLOCK_COLUMN) == frame_block(config))
        .select(*SECTION_KEY, "frame_id", "team_id", *metrics)
    )


def _has_coordinates(entity: Column) -> Column:
    return entity["x_norm"].isNotNull() & entity["y_norm"].isNotNull()
