"""Play sequences: runs of consecutive logged plays by the same team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.operators.blocks import BLOCK_COLUMN, time_block
from pitchflow.operators.events import COMPLETED, PLAY_ORDER, UNSUCCESSFUL
from pitchflow.operators.ranking import (
    DUPLICATE_COUNT,
    DUPLICATE_INDEX,
    collapse_duplicates,
    exclusive_prefix_sum,
    top_k,
    expand_duplicates,
)

SEQUENCE_INPUT_COLUMNS = ("match_id", *PLAY_ORDER, "team", "evaluation")


def assign_play_sequences(plays: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Assign a 0-based sequence number per match to plays with a non-null team. Duplicates are preserved."""
    prev_team = when(col(DUPLICATE_INDEX) > 0, col("team")).otherwise(col("prev_team"))
    return expand_duplicates(_assign_sequence_ids(plays, config)).select(
        *plays.columns,
        prev_team.alias("prev_team"),
        when(prev_team != col("team"), 1).otherwise(0).alias("is_change"),
        "possession_seq",
        concat("match_id", lit("_P"), "possession_seq").alias("possession_id"),
    )


def play_sequence_summary(plays: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return one row per sequence, with its play count, outcome counts and time range."""

    def count_outcome(evaluation: str) -> Column:
        return F.sum(
            when(col("evaluation") == evaluation, col(DUPLICATE_COUNT)).otherwise(0)
        )

    return (
        _assign_sequence_ids(plays.select(*SEQUENCE_INPUT_COLUMNS), config)
        .groupBy("match_id", "possession_seq", "team")
        .agg(
            F.sum(DUPLICATE_COUNT).alias("n_plays"),
            count_outcome(COMPLETED).alias("successful"),
            count_outcome(UNSUCCESSFUL).alias("unsuccessful"),
            F.min("event_time").alias("seq_start"),
            F.max("event_time").alias("seq_end"),
        )
    )


def compute_sequence_length_histogram(sequences: DataFrame) -> DataFrame:
    """Count sequences by length, given the output of `play_sequence_summary`."""
    return sequences.groupBy("n_plays").agg(count("*").alias("n_sequences"))


def get_longest_sequences(sequences: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` sequences with the most plays, given the output of `play_sequence_summary`."""
    return top_k(sequences, [desc("n_plays"), "match_id", "possession_seq"], k)


def _assign_sequence_ids(plays: DataFrame, config: Config) -> DataFrame:
    """Drop plays with a null team, collapse duplicates, and add `prev_team` and `possession_seq`.

    Team changes are counted within each time block. One-row block summaries then give each block the
    previous block's last team and the cumulative change count. Sequences are so short that merging
    them per match, as `aggregate_runs` does, would barely reduce the row count.
    """
    block_keys = ["match_id", BLOCK_COLUMN]
    team_changes = _count_team_changes_in_blocks(
        plays.select("match_id", *PLAY_ORDER, "team"), config
    )
    block_summaries = team_changes.groupBy(*block_keys).agg(
        min_by("team", struct(*PLAY_ORDER)).alias("first_team"),
        max_by("team", struct(*PLAY_ORDER)).alias("last_team"),
        F.max("_changes").alias("changes"),
    )
    boundary_change = when(col("first_team") != col("_handed_by"), 1).otherwise(0)
    preceding_changes = exclusive_prefix_sum(
        col("changes") + boundary_change, ["match_id"], [BLOCK_COLUMN]
    )
    block_offsets = block_summaries.withColumn(
        "_handed_by",
        lag("last_team").over(Window.partitionBy("match_id").orderBy(BLOCK_COLUMN)),
    ).select(
        *block_keys,
        "_handed_by",
        (preceding_changes + boundary_change).alias("_offset"),
    )
    return (
        _count_team_changes_in_blocks(plays, config)
        .join(block_offsets.hint("merge"), block_keys)
        .withColumns(
            {
                "prev_team": coalesce("prev_team", "_handed_by"),
                "possession_seq": expr("_offset + _changes"),
            }
        )
    )


def _count_team_changes_in_blocks(plays: DataFrame, config: Config) -> DataFrame:
    block_window = Window.partitionBy("match_id", BLOCK_COLUMN).orderBy(*PLAY_ORDER)
    return (
        collapse_duplicates(plays.filter("team IS NOT NULL"))
        .withColumn(BLOCK_COLUMN, time_block("event_time", config))
        .withColumn("prev_team", lag("team").over(block_window))
        .withColumn(
            "_changes", count_if(col("team") != col("prev_team")).over(block_window)
        )
    )
