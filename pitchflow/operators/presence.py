"""Encode the frames in which each person is tracked as bitmasks.

Each person's frames are aggregated into 64-bit *words*, one row per 64 frames, before any shuffle.
Duplicate rows set the same bit. Tracking gaps and starts can therefore be queried from a table 64 times
smaller than the positions table.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    greatest,
    instr,
    length,
    lit,
    nullifzero,
    reverse,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import bucket_index
from pitchflow.operators.blocks import BLOCK_COLUMN, overlapping_blocks

TRACK_KEY = ("match_id", "game_section", "team_id", "person_id")

_WORDS_PER_PAGE = 512
_WORD_KEY = ("match_id", "_page", "game_section", "word")


def frame_word_index() -> Column:
    """Return the index of the 64-bit word that contains `frame_id`."""
    return shiftright("frame_id", 6)


def frame_bitmask() -> Column:
    """Return an aggregate expression that sets one bit for each `frame_id` in a word."""
    return expr("bit_or(shiftleft(1L, int(frame_id & 63)))")


def bits_before_frame(mask_column: str) -> Column:
    """Keep only the mask bits for frames before the row's `frame_id`."""
    return expr(f"{mask_column} & ~shiftleft(-1L, int(frame_id & 63))")


def is_frame_bit_set(mask_column: str, frame_id: int) -> Column:
    """Return whether the row's `word` contains `frame_id` and its bit is set in the mask."""
    return expr(
        f"word = {frame_id >> 6} AND getbit({mask_column}, {frame_id & 63}) = 1"
    )


def first_frame(mask: Column) -> Column:
    """Return the earliest frame set in the mask of a row's `word`. The mask must be non-zero."""
    return col("word") * 64 + instr(reverse(F.bin(mask)), "1") - 1


def last_frame(mask: Column) -> Column:
    """Return the latest frame set in the mask of a row's `word`, or null if the mask is zero."""
    return col("word") * 64 + length(F.bin(nullifzero(mask))) - 1


def build_presence_masks(positions: DataFrame) -> DataFrame:
    """Build one row per person, section and `word`, with the input row count (`rows`) and four bitmasks.

    `tracked` marks frames that have a position. These split into `continued`, where the person was also
    tracked in the previous frame, and `started`. `crossed` marks continued frames whose previous frame is
    in another section. Words are partitioned into pages for sorting, each with a one-word lookback.
    """
    words = positions.groupBy(*TRACK_KEY, frame_word_index().alias("word")).agg(
        frame_bitmask().alias("tracked"), count("*").alias("rows")
    )
    paged_words = words.withColumn(
        "_page", overlapping_blocks(col("word"), _WORDS_PER_PAGE, lookback=1)
    )
    partition_keys = ("match_id", "_page", "person_id")
    masks = {
        "continued": _continued_frames_mask(Window.partitionBy(*partition_keys)),
        "_within_section": _continued_frames_mask(
            Window.partitionBy(*partition_keys, "game_section")
        ),
    }
    return (
        paged_words.repartition("match_id", "_page")
        .withColumns(masks)
        .filter(col("_page") == bucket_index(col("word"), _WORDS_PER_PAGE))
        .selectExpr(
            "*",
            "tracked ^ continued AS started",
            "continued ^ _within_section AS crossed",
        )
    )


def explode_frame_mask(words: DataFrame, mask_column: str) -> DataFrame:
    """Explode a bitmask into one row per set bit, with the corresponding `frame_id`."""
    return (
        words.filter(f"{mask_column} != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter(f"getbit({mask_column}, bit) = 1")
        .selectExpr("*", "word * 64 + bit AS frame_id")
    )


def get_continued_frames(
    positions: DataFrame, entity_key: str = "person_id"
) -> DataFrame:
    """Return the match, section and frame of each row retained in the bronze layer, per person or per team."""
    words = (
        build_presence_masks(positions)
        .groupBy(*_WORD_KEY, entity_key)
        .agg(bit_or("continued").alias("continued"))
    )
    return explode_frame_mask(words, "continued").select(
        "match_id", "game_section", "frame_id", entity_key
    )


def get_team_presence(positions: DataFrame) -> DataFrame:
    """Return each frame's `tracked_teams` and `teams`, the subset with a member also tracked in the previous frame."""
    team_masks = (
        build_presence_masks(positions)
        .groupBy(*_WORD_KEY, "team_id")
        .agg(expr("bit_or(tracked) AS tracked"), expr("bit_or(continued) AS continued"))
    )
    words = team_masks.groupBy(*_WORD_KEY).agg(
        expr("collect_list(struct(team_id, tracked, continued)) AS teams"),
        expr("bit_or(tracked) AS anyone"),
    )
    return explode_frame_mask(words, "anyone").selectExpr(
        "match_id",
        "game_section",
        "frame_id",
        "filter(teams, team -> getbit(team.tracked, bit) = 1).team_id AS tracked_teams",
        "filter(teams, team -> getbit(team.continued, bit) = 1).team_id AS teams",
    )


def build_presence_history(positions: DataFrame) -> DataFrame:
    """Extend `build_presence_masks` with running aggregates per match and person, across all sections.

    `steps_before` counts the continued frames in preceding words and `seen_before` is the last tracked frame
    in those words. `all_tracked` and `all_continued` combine the masks of all sections that share the word.
    """
    window = Window.partitionBy("match_id", "person_id").orderBy("word")
    current_word = window.rangeBetween(0, 0)
    preceding_words = window.rangeBetween(Window.unboundedPreceding, -1)
    return build_presence_masks(positions).withColumns(
        {
            "all_tracked": bit_or("tracked").over(current_word),
            "all_continued": bit_or("continued").over(current_word),
            "steps_before": zeroifnull(
                F.sum(bit_count("continued")).over(preceding_words)
            ),
            "seen_before": F.max(last_frame(col("tracked"))).over(preceding_words),
        }
    )


def count_continued_per_block(
    positions: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Count `continued` frames per match, person and frame block."""
    word_start = col("word") * 64
    words = build_presence_masks(positions).withColumn(
        BLOCK_COLUMN, overlapping_blocks(word_start, config.block_frames, 63)
    )
    block_offset = col(BLOCK_COLUMN) * config.block_frames - word_start
    bits_outside_block = {
        "below": block_offset,
        "above": 64 - block_offset - config.block_frames,
    }
    return (
        words.withColumns(
            {
                name: greatest(bits, lit(0)).cast("int")
                for name, bits in bits_outside_block.items()
            }
        )
        .groupBy("match_id", "person_id", BLOCK_COLUMN)
        .agg(
            expr(
                "sum(bit_count(shiftleft(shiftrightunsigned(continued, below), below + above))) AS continued"
            )
        )
    )


def _continued_frames_mask(window: WindowSpec) -> Column:
    """Return the mask of `tracked` frames whose previous frame is also tracked in the same window partition."""
    current_mask, prev_mask = (
        bit_or("tracked").over(window.orderBy("word").rangeBetween(offset, offset))
        for offset in (0, -1)
    )
    shifted_mask = shiftleft(current_mask, 1).bitwiseOR(
        shiftrightunsigned(zeroifnull(prev_mask), 63)
    )
    return col("tracked").bitwiseAND(shifted_mask)
