"""Shared helpers for loading query inputs and writing results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchflow.operators import bronze, gold, silver, states
from pitchflow.plans import tables
from pitchflow.sources.dataset import Dataset
from pitchflow.sources.warehouse import Warehouse


def write_and_read_back(
    table_name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a table in a temporary warehouse and read it back."""
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(table_name, df, partition_by)
    return warehouse.read(table_name)


def get_bronze(
    dataset: Dataset,
    measures: tuple[str, ...] = bronze.MEASURES,
    keep_blocks: bool = False,
) -> DataFrame:
    """Read the stored bronze layer if available, otherwise build it with at least the given `measures`."""
    return dataset.stored_or(
        tables.BRONZE,
        lambda: bronze.enrich_positions(
            dataset.positions,
            dataset.matches,
            measures=measures,
            keep_blocks=keep_blocks,
        ),
    )


def get_silver(dataset: Dataset) -> DataFrame:
    """Read the stored silver layer if available, otherwise build it."""
    return dataset.stored_or(
        tables.SILVER,
        lambda: silver.build_team_frame_metrics(
            get_bronze(dataset, keep_blocks=True), dataset.matches
        ),
    )


def get_frame_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game state for every frame in a dataset."""
    dataset = Dataset(spark, data_dir)
    return states.frame_states(dataset.positions, dataset.matches)


def get_ball_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-frame states like `get_frame_states`, but without player data."""
    dataset = Dataset(spark, data_dir)
    return states.build_ball_states(dataset.positions, dataset.matches)


def get_stages(
    spark: SparkSession, data_dir: str, player_metrics: bool = False
) -> DataFrame:
    """Return flattened stages from the stored table if available, otherwise build them with optional player metrics."""
    dataset = Dataset(spark, data_dir)
    build_stages = gold.stages_from_positions if player_metrics else gold.ball_stages
    stages = dataset.stored_or(
        tables.STAGES, lambda: build_stages(dataset.positions, dataset.matches)
    )
    return gold.unpack_metrics(stages) if "team_metrics" in stages.columns else stages
