"""Ball, player and team reports built from tracking data."""

from pyspark.sql import DataFrame, SparkSession

from pitchflow.functions.clock import get_kickoff_ranges
from pitchflow.operators import directions, lookups, profiles, states
from pitchflow.operators.positions import SECTION_KEY, get_frame_snapshot
from pitchflow.queries.common import get_ball_states, get_bronze, get_frame_states
from pitchflow.reports import ball, players, space, teams
from pitchflow.sources.dataset import Dataset


def kickoff_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entities in the first three frames of each half, labelled as ball, referee or player."""
    return get_frame_snapshot(
        Dataset(spark, data_dir).positions, get_kickoff_ranges(span=2)
    )


def match_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team, with the team's opponent."""
    return lookups.match_teams(Dataset(spark, data_dir).matches)


def opening_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's mean position over the opening frames of each half."""
    dataset = Dataset(spark, data_dir)
    return directions.compute_opening_positions(dataset.positions, dataset.matches)


def infer_goalkeeper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's goalkeeper per half as the player who starts farthest from the halfway line."""
    return directions.infer_goalkeeper(opening_positions(spark, data_dir))


def attack_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each team's attack direction per half."""
    dataset = Dataset(spark, data_dir)
    return directions.attack_directions(dataset.positions, dataset.matches)


def attacking_x(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orient each position's x to its team's attack direction, using the team in possession for the ball."""
    dataset = Dataset(spark, data_dir)
    return directions.with_attacking_x(dataset.positions, dataset.matches)


def team_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's centroid over the first 501 frames of each half."""
    dataset = Dataset(spark, data_dir)
    return directions.compute_team_centroids(dataset.positions, dataset.matches)


def entity_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's trajectory per match, with current and lagged values in each row."""
    return players.entity_traces(Dataset(spark, data_dir).positions)


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home and guest teams' possession share during live play for each match."""
    dataset = Dataset(spark, data_dir)
    return ball.compute_possession_share(dataset.positions, dataset.matches)


def ball_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize frequency, speed and displacement by ball status (alive or dead)."""
    return ball.summarize_ball_status(Dataset(spark, data_dir).positions)


def ball_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frames where possession or ball status changes."""
    return ball.find_ball_transitions(Dataset(spark, data_dir).positions)


def nearest_to_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the players and referees in each frame by distance to the ball."""
    return ball.nearest_to_ball(Dataset(spark, data_dir).positions)


def tracking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the positions table: row count, distinct keys, frame and time ranges, and optional field completeness."""
    return profiles.profile_tracking(Dataset(spark, data_dir).positions)


def approx_tracking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of matches, persons and frames, per team and overall."""
    return profiles.estimate_tracking_profile(Dataset(spark, data_dir).positions)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of speed for each club, the referees and the ball."""
    return profiles.estimate_speed_quantiles(Dataset(spark, data_dir).positions)


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position rows per match and per team."""
    return profiles.value_counts(
        Dataset(spark, data_dir).positions, ["match_id", "team_id"]
    )


def frame_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last frame, row count and distinct frame count for each half."""
    return profiles.compute_frame_extent(
        Dataset(spark, data_dir).positions, SECTION_KEY
    )


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the silver layer's size and the completeness of its offside line, goal distance and score columns."""
    measures = ["offside_line", "ball_distance_target", "frame_score"]
    return profiles.profile_table(
        states.build_team_states(get_frame_states(spark, data_dir)),
        ["match_id", "team_id"],
        measures,
    )


def silver_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each match's silver rows by team, play state, possession flag and possession zone."""
    columns = ["team_id", "play_state", "has_possession", "possession_zone"]
    return profiles.value_counts(
        states.build_team_states(get_ball_states(spark, data_dir)),
        columns,
        per=["match_id"],
    )


def rolling_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live possession and progress toward goal per team and frame over a trailing five-second window."""
    return teams.rolling_momentum(
        states.build_team_states(get_ball_states(spark, data_dir))
    )


def defensive_line_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's offside line height when out of possession, grouped by ball zone."""
    dataset = Dataset(spark, data_dir)
    frames = states.frame_states(dataset.positions, dataset.matches, measures=())
    return teams.compute_defensive_line_by_zone(states.build_possession_states(frames))


def team_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's height, length and width during live play, in and out of possession."""
    return teams.compute_team_shape(
        states.build_team_states(_build_full_team_states(spark, data_dir))
    )


def space_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's share of pitch control per live frame, overall and by third."""
    dataset = Dataset(spark, data_dir)
    return space.compute_space_control(dataset.positions, dataset.matches)


def ball_carries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ball carries from tracking data alone and classify each outcome as a pass, turnover or stoppage."""
    return ball.detect_ball_carries(Dataset(spark, data_dir).positions)


def zone_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team and opponent player counts in the ball's zone to identify overloads."""
    return teams.compute_zone_overloads(
        states.build_possession_states(_build_full_team_states(spark, data_dir))
    )


def offside_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect live-play intervals in which a player on the team in possession is in an offside position."""
    return players.detect_offside_spells(
        states.build_possession_states(_build_full_team_states(spark, data_dir))
    )


def player_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's tracked time, distance and speed per match, with their name and playing position."""
    dataset = Dataset(spark, data_dir)
    return players.player_workload(dataset.positions, dataset.players)


def high_speed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each player's high-speed runs lasting at least one second."""
    return players.detect_high_speed_runs(Dataset(spark, data_dir).positions)


def _build_full_team_states(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return states.frame_states(
        dataset.positions, dataset.matches, measures=["y"], whole_team=True
    )
