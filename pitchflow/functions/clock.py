"""Column expressions for frame ranges, buckets, durations and `MM:SS` formatting."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, format_string, lit

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.rounding import round_half_up, rounded_ratio

MICROS_PER_SECOND = 1_000_000


def bucket_index(value: Column, width: int) -> Column:
    """Return the index of the bucket of size `width` containing `value`. Non-decreasing in `value`."""
    return floor(value / width)


def in_frame_ranges(ranges: Iterable[tuple[int, int]]) -> Column:
    """Return whether `frame_id` is in any of the inclusive ranges."""
    frame_id = col("frame_id")
    return reduce(
        operator.or_,
        (frame_id.between(start, end) for start, end in ranges),
        lit(False),
    )


def get_kickoff_ranges(span: int, config: Config = DEFAULT) -> list[tuple[int, int]]:
    """Return one range per half, covering the kick-off frame and the next `span` frames."""
    return [(start, start + span) for start in config.half_starts.values()]


def duration_columns(num_frames: Column, config: Config = DEFAULT) -> dict[str, Column]:
    """Build the `duration_sec` and `duration_min` columns from a frame count."""
    seconds = num_frames / config.frames_per_second
    return {"duration_sec": seconds, "duration_min": round_half_up(seconds / 60, 2)}


def mean_duration(config: Config = DEFAULT) -> Column:
    """Aggregate `num_frames` into the exact mean duration in seconds, rounded to two decimals."""
    return rounded_ratio(
        F.sum("num_frames"), count("num_frames") * config.frames_per_second, 2
    )


def format_match_clock(elapsed_frames: Column, config: Config = DEFAULT) -> Column:
    """Format elapsed frames as `MM:SS`, rounding down to whole seconds. Minutes can exceed two digits."""
    seconds = bucket_index(elapsed_frames, config.frames_per_second)
    return format_string("%02d:%02d", bucket_index(seconds, 60), seconds % 60)
