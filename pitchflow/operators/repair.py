"""Interpolate short gaps in the tracking data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    last,
    lead,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import MICROS_PER_SECOND
from pitchflow.functions.rounding import fixed_point_mean, to_fixed_point
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    deal_blocks,
    frame_block,
    overlapping_blocks,
    size_block_partitions,
)
from pitchflow.operators.positions import deduplicate_positions
from pitchflow.sources.schemas import POSITIONS_SCHEMA

MAX_GAP = 25
REPAIR_TYPES = ("inserted", "filled", "unrepaired")

_BALL_STATE_COLUMNS = ("ball_possession", "ball_status")
_NON_INTERPOLATED_COLUMNS = ("z", "speed", "distance", "acceleration", "m_flag")


def interpolate_gaps(
    positions: DataFrame, max_gap: int = MAX_GAP, config: Config = DEFAULT
) -> DataFrame:
    """Deduplicate positions and linearly interpolate gaps of up to `max_gap` frames.

    A gap lies between two anchors: rows of the same person and half with non-null x and y. Existing rows in
    the gap have both coordinates overwritten. Missing frames are inserted with the ball state forward-filled
    from the previous anchor. `repair` is `kept` for anchors, otherwise `filled`, `inserted` or `unrepaired`.
    The result is clustered by match and block, ready to be written.
    """
    max_span = max_gap + 1
    block = overlapping_blocks(
        col("frame_id") - max_span, config.block_frames, 2 * max_span
    ).alias(BLOCK_COLUMN)
    deduplicated = deduplicate_positions(
        deal_blocks(
            positions.select(*POSITIONS_SCHEMA.names, block),
            size_block_partitions(positions, config),
        )
    )
    track_window = Window.partitionBy(
        "person_id", "match_id", BLOCK_COLUMN, "game_section"
    ).orderBy("frame_id")
    has_coordinates = expr("x IS NOT NULL AND y IS NOT NULL")
    anchor = when(
        has_coordinates, struct("frame_id", "timestamp", "x", "y", *_BALL_STATE_COLUMNS)
    )
    neighbour_columns = {
        "before": last("anchor", ignorenulls=True).over(
            track_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "after": expr("lead(anchor) IGNORE NULLS").over(track_window),
        "next_frame": lead("frame_id").over(track_window),
    }
    expanded = (
        deduplicated.withColumn("anchor", anchor)
        .withColumns(neighbour_columns)
        .filter(col(BLOCK_COLUMN) == frame_block(config))
        .withColumn(
            "bridged", col("after.frame_id") - col("before.frame_id") <= max_span
        )
        .withColumn(
            "frame",
            expr("explode(sequence(frame_id, if(bridged, next_frame - 1, frame_id)))"),
        )
    )

    is_original = col("frame") == col("frame_id")
    frames_since = col("frame") - col("before.frame_id")
    frames_until = col("after.frame_id") - col("frame")
    elapsed_micros = floor(frames_since * MICROS_PER_SECOND / config.frames_per_second)
    inserted_values = {
        name: col("before")[name] for name in _BALL_STATE_COLUMNS
    } | dict.fromkeys(_NON_INTERPOLATED_COLUMNS)
    inserted_values["timestamp"] = timestamp_micros(
        unix_micros("before.timestamp") + elapsed_micros
    )

    def interpolate(axis: str) -> Column:
        weighted_sum = (
            to_fixed_point(col("before")[axis]) * frames_until
            + to_fixed_point(col("after")[axis]) * frames_since
        )
        return when(
            col("bridged") & (frames_since > 0),
            fixed_point_mean(weighted_sum, frames_since + frames_until, 2),
        ).otherwise(col(axis))

    repair_type = (
        when(~is_original, "inserted")
        .when(has_coordinates, "kept")
        .when(col("bridged"), "filled")
    )
    output_columns = {
        name: when(is_original, col(name)).otherwise(value)
        for name, value in inserted_values.items()
    }
    output_columns |= {
        "frame_id": col("frame"),
        "x": interpolate("x"),
        "y": interpolate("y"),
    }
    return expanded.withColumns(
        output_columns | {"repair": repair_type.otherwise("unrepaired")}
    ).select(*POSITIONS_SCHEMA.names, "repair")


def count_repairs(repaired_positions: DataFrame) -> DataFrame:
    """Count inserted, filled and unrepaired rows per match."""
    return repaired_positions.groupBy("match_id").agg(
        *(
            count_if(col("repair") == repair_type).alias(f"n_{repair_type}")
            for repair_type in REPAIR_TYPES
        )
    )
