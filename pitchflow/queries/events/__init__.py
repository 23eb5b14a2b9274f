"""Tables and reports built from event data, alone or joined with tracking data."""

from pyspark.sql import DataFrame, SparkSession

from pitchflow.operators import events, sequences
from pitchflow.plans import loads, tables
from pitchflow.queries.common import get_stages, write_and_read_back
from pitchflow.reports import alignment, match_log, passing, season
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.warehouse import Warehouse


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flattened event table, with the event type and one column per field of the known types."""
    return write_and_read_back(
        tables.FLAT_EVENTS, events.flatten_events(Dataset(spark, data_dir).events)
    )


def extract_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the play table by extracting passes and crosses from their six nested paths in the event schema."""
    return write_and_read_back(tables.PLAYS, _load_plays(spark, data_dir))


def play_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each play a sequence number shared by consecutive plays of the same team."""
    warehouse = Warehouse.temporary(spark)
    loads.store_play_sequences(_load_plays(spark, data_dir), warehouse)
    return warehouse.read(tables.SEQUENCES)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type and plays by context."""
    return match_log.count_event_types(Dataset(spark, data_dir).events)


def list_phase_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each match's plays, ordered by the provider's possession phase."""
    return match_log.list_phase_plays(_load_plays(spark, data_dir))


def list_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each match's passes chronologically, with players, locations and details."""
    return match_log.list_passes(_load_plays(spark, data_dir))


def list_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each match's shots chronologically, with expected goals (xG), assist and outcome."""
    return match_log.list_shots(Dataset(spark, data_dir).events)


def play_sequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, outcomes and time span of each same-team play sequence."""
    return sequences.play_sequence_summary(_load_plays(spark, data_dir))


def sequence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count play sequences by length."""
    return sequences.compute_sequence_length_histogram(
        play_sequence_summary(spark, data_dir)
    )


def longest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 play sequences by play count."""
    return sequences.get_longest_sequences(play_sequence_summary(spark, data_dir))


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's pass network, with the count and distance of completed plays per passer-recipient pair."""
    return passing.pass_network(Dataset(spark, data_dir).events)


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in their team's pass network."""
    return passing.compute_pass_network_rank(pass_network(spark, data_dir))


def team_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shots, goals and expected goals for and against each team per match."""
    dataset = Dataset(spark, data_dir)
    return match_log.team_shooting(dataset.events, dataset.matches)


def player_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report season statistics per player: appearances, plays, shots, duels and on-pitch expected goals."""
    dataset = Dataset(spark, data_dir)
    return season.build_player_season_report(dataset.players, dataset.events)


def zone_threat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a chain of completed plays from each zone ends in a goal."""
    dataset = Dataset(spark, data_dir)
    return passing.compute_zone_threat(
        dataset.events, dataset.positions, dataset.matches
    )


def events_at_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join events to ball frames and report the drift from the provider's calculated frame."""
    dataset = Dataset(spark, data_dir)
    return alignment.events_at_frames(dataset.events, dataset.positions)


def plays_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and shots per stage, with a separate count of plays attributed to the opponent."""
    return alignment.plays_per_stage(
        get_stages(spark, data_dir), Dataset(spark, data_dir).events
    )


def pass_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure opponent proximity to the passer at the time of each play."""
    dataset = Dataset(spark, data_dir)
    return alignment.compute_pass_pressure(dataset.events, dataset.positions)


def _load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.all_plays(Dataset(spark, data_dir).events)
