"""Row counts and table profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from pitchflow.functions.entities import is_ball
from pitchflow.operators.presence import frame_bitmask, frame_word_index

_OPTIONAL_FIELDS = {
    "n_with_possession": "ball_possession",
    "n_with_status": "ball_status",
    "n_with_z": "z",
}
_SKETCH_BITS = 14


def get_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys`."""
    return df.select(*keys).distinct()


def count_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows for each combination of `keys`, treating null as a distinct value."""
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def value_counts(
    df: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Count rows per value of each of `columns` in a single pass. Values are cast to strings."""
    combination_counts = count_by_keys(df, *per, *columns).withColumns(
        {column: col(column).cast("string") for column in columns}
    )
    return (
        combination_counts.unpivot(
            [*per, "n_rows"], list(columns), "column_name", "column_value"
        )
        .groupBy(*per, "column_name", "column_value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def compute_frame_extent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last frame, row count and distinct frame count for each group."""
    word_stats = df.groupBy(*keys, frame_word_index()).agg(
        F.min("frame_id").alias("first"),
        F.max("frame_id").alias("last"),
        count("*").alias("rows"),
        frame_bitmask().alias("frames"),
    )
    return word_stats.groupBy(*keys).agg(
        F.min("first").alias("min_frame"),
        F.max("last").alias("max_frame"),
        F.sum("rows").alias("n_rows"),
        F.sum(bit_count("frames")).alias("n_frames"),
    )


def profile_table(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return a one-row profile: row count, distinct counts of `keys`, and non-null count, min and max of `measures`.

    Rows are pre-aggregated by `keys`, so the distinct counts run on one row per key combination.
    """
    aggregates = {
        f"{prefix}_{measure}": (partial_fn(measure), merge_fn)
        for measure in measures
        for prefix, partial_fn, merge_fn in (
            ("n", count, _sum_or_zero),
            ("min", F.min, F.min),
            ("max", F.max, F.max),
        )
    }
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items()),
    )
    return group_stats.agg(
        _sum_or_zero("n_rows").alias("n_rows"),
        *(count_distinct(key).alias(f"distinct_{key}") for key in keys),
        *(merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items()),
    )


def profile_tracking(positions: DataFrame) -> DataFrame:
    """Return a one-row profile: row counts, exact distinct counts, frame and time ranges, and optional field counts.

    All distinct counts run on positions pre-aggregated into 64-frame bitmask words.
    """
    range_aggs = {
        "min_frame": (F.min, "frame_id"),
        "max_frame": (F.max, "frame_id"),
        "min_time": (F.min, "timestamp"),
        "max_time": (F.max, "timestamp"),
    }
    word_stats = positions.groupBy(
        "match_id", "team_id", "person_id", frame_word_index().alias("word")
    ).agg(
        count("*").alias("rows"),
        frame_bitmask().alias("frames"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in range_aggs.items()),
        *(count(column).alias(name) for name, column in _OPTIONAL_FIELDS.items()),
    )
    word_window = Window.partitionBy("match_id", "word")
    is_first_in_word = (
        row_number().over(word_window.orderBy("person_id", "team_id")) == 1
    )
    with_frame_counts = word_stats.withColumn(
        "frames", when(is_first_in_word, bit_count(bit_or("frames").over(word_window)))
    )
    return with_frame_counts.agg(
        _sum_or_zero("rows").alias("n_rows"),
        _sum_or_zero(when(is_ball(), col("rows"))).alias("n_ball_rows"),
        count_distinct("match_id").alias("n_matches"),
        count_distinct("team_id").alias("n_teams"),
        count_distinct("person_id").alias("n_persons"),
        _sum_or_zero("frames").alias("n_frames"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in range_aggs.items()),
        *(_sum_or_zero(name).alias(name) for name in _OPTIONAL_FIELDS),
    )


def estimate_tracking_profile(positions: DataFrame) -> DataFrame:
    """Estimate distinct match, person and frame counts per team and overall, with about 1% error.

    A single scan builds HyperLogLog sketches per team, which are unioned for the overall estimates.
    """
    sketch_keys = {
        "approx_matches": ["match_id"],
        "approx_persons": ["person_id"],
        "approx_frames": ["match_id", "frame_id"],
    }
    team_sketches = positions.groupBy("team_id").agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(xxhash64(*key), _SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    overall_sketches = team_sketches.agg(
        _sum_or_zero("n_rows").alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in sketch_keys),
    )
    sketches = team_sketches.withColumn("scope", lit("team")).unionByName(
        overall_sketches.withColumn("scope", lit("all")), allowMissingColumns=True
    )
    return sketches.select(
        "scope",
        "team_id",
        "n_rows",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_keys),
    )


def estimate_speed_quantiles(
    positions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate speed percentiles per team, using mergeable summaries with a rank error of 0.02%."""
    quantiles = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], accuracy=5_000
    )
    return (
        positions.filter("speed IS NOT NULL")
        .groupBy("team_id")
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select(
            "team_id",
            "n_values",
            *(get("quantiles", i).alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def _sum_or_zero(counts: Column | str) -> Column:
    return zeroifnull(F.sum(counts))
