"""Filter and deduplicate tracked positions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import in_frame_ranges
from pitchflow.functions.entities import entity_type, is_ball, is_player, is_referee
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    size_block_partitions,
    split_into_blocks,
)

POSITION_KEY = ("match_id", "frame_id", "person_id")
MATCH_PERSON_KEY = ("match_id", "person_id")
SECTION_KEY = ("match_id", "game_section")

_ENTITY_FILTERS = {
    "ball": is_ball,
    "referee": is_referee,
    "player": is_player,
    "non_ball": lambda: ~is_ball(),
    "non_referee": lambda: ~is_referee(),
}


def filter_entities(df: DataFrame, kind: str) -> DataFrame:
    """Filter rows by entity kind: `ball`, `referee`, `player`, `non_ball` or `non_referee`."""
    if kind not in _ENTITY_FILTERS:
        raise ValueError(
            f"unknown kind {kind!r}; expected one of {', '.join(_ENTITY_FILTERS)}"
        )
    return df.filter(_ENTITY_FILTERS[kind]())


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate positions. Rows with the same match, frame and person are assumed to be identical.

    Section and team are functionally dependent on the key. Grouping by them too leaves only fixed-width
    values to aggregate, so a hash aggregate drops duplicates before the shuffle and unused measures are pruned.
    Block-partitioned input is deduplicated within each block, without a shuffle.
    """
    dependent_columns = [
        column
        for column in ("game_section", "team_id", BLOCK_COLUMN)
        if column in positions.columns
    ]
    return positions.dropDuplicates([*POSITION_KEY, *dependent_columns])


def deduplicate_positions_by_block(
    positions: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Apply `deduplicate_positions` to a full table in tasks of bounded size, clustered by match and block."""
    return deduplicate_positions(
        split_into_blocks(positions, size_block_partitions(positions, config))
    ).drop(BLOCK_COLUMN)


def get_ball_positions(positions: DataFrame) -> DataFrame:
    """Return the deduplicated ball positions, one row per frame."""
    return deduplicate_positions(filter_entities(positions, "ball"))


def get_frame_snapshot(
    positions: DataFrame,
    frame_ranges: Iterable[tuple[int, int]],
    match_id: str | None = None,
) -> DataFrame:
    """Return the rows in the inclusive frame ranges, optionally for one match, labelled with their entity `kind`."""
    if match_id is not None:
        positions = positions.filter(col("match_id") == match_id)
    return positions.filter(in_frame_ranges(frame_ranges)).withColumn(
        "kind", entity_type()
    )
