"""Reports on possession stages across the nine pitch zones."""

from pyspark.sql import DataFrame, SparkSession

from pitchflow.operators import gold
from pitchflow.queries.common import get_stages
from pitchflow.reports import transitions
from pitchflow.sources.dataset import Dataset


def true_ball_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's actual ball speed and a progress score unaffected by turnovers."""
    dataset = Dataset(spark, data_dir)
    return gold.compute_true_ball_stage_metrics(dataset.positions, dataset.matches)


def zone_move_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's zone transition matrix, including turnovers."""
    return transitions.build_zone_transition_matrix(get_stages(spark, data_dir))


def possession_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each possession's zone route, length and closest approach to goal."""
    return transitions.build_possession_routes(get_stages(spark, data_dir))


def frequent_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's ten most frequent three-zone routes."""
    return transitions.find_frequent_zone_routes(get_stages(spark, data_dir))


def turnovers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize turnovers by team and zone, including how often possession is regained within five seconds."""
    return transitions.summarize_turnovers_by_zone(get_stages(spark, data_dir))


def zone_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a possession reaches the centre of the final third, per team and starting zone."""
    return transitions.compute_zone_reach_probability(get_stages(spark, data_dir))
