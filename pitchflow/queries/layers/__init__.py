"""Build and write the bronze, silver and gold layers for tracking data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchflow.operators import gold, states
from pitchflow.operators.blocks import cluster_by_match
from pitchflow.plans import loads, tables
from pitchflow.queries.common import (
    get_ball_states,
    get_bronze,
    get_silver,
    get_stages,
    write_and_read_back,
)
from pitchflow.session import materialize
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.folders import export_documents, export_lines
from pitchflow.sources.warehouse import MATCH_PARTITION_COLUMNS, Warehouse

UPDATE_FROM = datetime(2025, 4, 15, tzinfo=UTC)


def bronze_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich positions with attack direction, normalized coordinates, ball distance, zone and previous-frame values."""
    return write_and_read_back(
        tables.BRONZE, get_bronze(Dataset(spark, data_dir)), MATCH_PARTITION_COLUMNS
    )


def silver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-frame rows for each team and the ball, with players, offside line, possession, zone and score."""
    return write_and_read_back(
        tables.SILVER, get_silver(Dataset(spark, data_dir)), MATCH_PARTITION_COLUMNS
    )


def gold_possessions_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the possession table, including stoppages, with durations and cumulative time."""
    possessions = gold.build_all_possessions(
        states.build_possession_states(get_ball_states(spark, data_dir))
    )
    return write_and_read_back(
        tables.POSSESSIONS, cluster_by_match(possessions), MATCH_PARTITION_COLUMNS
    )


def gold_possession_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split possessions into stages across the nine zones, with metrics for the team in possession and its opponent."""
    stages = gold.pack_metrics(get_stages(spark, data_dir, player_metrics=True))
    return gold.unpack_metrics(
        write_and_read_back(
            tables.STAGES, cluster_by_match(stages), MATCH_PARTITION_COLUMNS
        )
    )


def gold_play_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of alternating live and interrupted play intervals."""
    return write_and_read_back(
        tables.PLAY_STATES,
        gold.build_play_state_runs(
            states.build_team_states(get_ball_states(spark, data_dir))
        ),
    )


def gold_active_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the possession table for live play only, with wall-clock start and end times."""
    possession_states = states.build_possession_states(get_ball_states(spark, data_dir))
    return write_and_read_back(
        tables.LIVE_POSSESSIONS, gold.build_active_possessions(possession_states)
    )
