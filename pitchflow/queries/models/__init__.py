"""Prediction, clustering and similarity search queries."""

from pyspark.sql import DataFrame, SparkSession

from pitchflow.models import formations, outcomes, roles, similarity, styles
from pitchflow.queries.common import get_bronze, get_stages
from pitchflow.sources.dataset import Dataset


def shot_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the goal probability of each shot."""
    return outcomes.shot_goal_model(Dataset(spark, data_dir).events)


def pass_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of each pass or cross."""
    return outcomes.pass_completion_model(Dataset(spark, data_dir).events)


def player_pass_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each player by completions above expected, given the difficulty of their plays."""
    return outcomes.player_pass_ratings(pass_completion_model(spark, data_dir))


def next_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-zone and turnover probabilities for each stage."""
    return outcomes.next_zone_model(get_stages(spark, data_dir))


def possession_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster possessions into five styles by length and ball location."""
    return styles.possession_style_clusters(get_stages(spark, data_dir))


def similar_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sufficiently long possession, find the three from other matches with the most similar zone profiles."""
    return similarity.similar_possessions(
        similarity.build_zone_profiles(get_stages(spark, data_dir))
    )


def formation_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each team's halves into phases with a constant formation."""
    dataset = Dataset(spark, data_dir)
    return formations.formation_phases(dataset.positions, dataset.matches)
