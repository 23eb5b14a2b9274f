"""Detect formations from player positions and segment each team's play into formation phases.

In each short window, outfield players are sorted by mean depth and weighted by how long they were tracked.
They are then clustered into lines: every split of that ordering into three or four groups is fitted to
evenly spaced lines by least squares. Detection is not limited to a predefined list of formations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    mode,
    percentile,
    sort_array,
    struct,
    try_divide,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.clock import bucket_index
from pitchflow.operators import runs
from pitchflow.operators.directions import TEAM_HALF_KEYS, attach_direction
from pitchflow.operators.positions import deduplicate_positions, filter_entities

# These names also cover staggered shapes: a 4-3-3 with a holding midfielder lines up as 4-1-2-3.
STANDARD_FORMATIONS = (
    "3-4-3",
    "3-5-2",
    "4-2-3-1",
    "4-3-3",
    "4-4-2",
    "4-5-1",
    "5-3-2",
    "5-4-1",
)

_WINDOW_KEYS = (*TEAM_HALF_KEYS, "window")
_MIN_OUTFIELD = 6


def formation_phases(
    positions: DataFrame,
    match_info: DataFrame,
    *,
    window_seconds: int = 10,
    vote_seconds: int = 120,
    preferred_formations: Sequence[str] = STANDARD_FORMATIONS,
    misfit_tolerance: float = 0.17,
    keeper_metres: float = 1.0,
    config: Config = DEFAULT,
) -> DataFrame:
    """Split each team's half into phases with a single formation. Duplicate rows are counted once.

    `lines` is the most frequent best-fit shape in a phase's windows, regardless of the formation name, and
    `n_frames` is the phase's frame count. `misfit` is the mean fraction of the spread in depth that the windows'
    formations leave unexplained, 0 for flat, evenly spaced lines. The formation is null if too few players have
    a position or the team's attacking direction is unknown.

    Args:
        window_seconds: Length of the windows over which positions are averaged.
        vote_seconds: Radius of the weighted vote that smooths each window's formation. Closer windows and those
            with more frames have more weight, so brief changes of shape do not start a new phase.
        preferred_formations: Formations to prefer if their misfit is within `misfit_tolerance` of the best fit.
        keeper_metres: Players within this distance of the deepest player are treated as duplicate goalkeeper ids.
    """
    mean_positions = _aggregate_window_positions(
        positions, window_seconds * config.frames_per_second
    )
    depths = _compute_outfield_depths(
        attach_direction(mean_positions, positions, match_info, config), keeper_metres
    )
    penalty = when(col("name").isin(*preferred_formations), 0).otherwise(
        misfit_tolerance
    )

    def min_by_cost(column: str, cost: Column) -> Column:
        return min_by(column, when(cost.isNotNull(), struct(cost, "name")))

    windows = (
        _score_candidate_formations(depths)
        .groupBy(*_WINDOW_KEYS, runs.RUN_START, runs.RUN_END, "n_frames")
        .agg(
            min_by_cost("name", col("misfit")).alias("lines"),
            *(
                min_by_cost(column, col("misfit") + penalty).alias(column)
                for column in ("name", "misfit")
            ),
        )
    )
    smoothed = _with_smoothed_formation(windows, vote_seconds // window_seconds)
    # Consecutive segments with the same `lines` form one phase, even if their formation names differ.
    segments = _merge_consecutive_runs(
        smoothed, "formation", mode("lines", deterministic=True).alias("lines")
    )
    dominant_formation = max_by("formation", struct("n_frames", "formation")).alias(
        "formation"
    )
    return _merge_consecutive_runs(segments, "lines", dominant_formation).selectExpr(
        *TEAM_HALF_KEYS,
        f"int({runs.RUN}) AS phase_id",
        "formation",
        "lines",
        f"{runs.RUN_START} AS start_frame",
        f"{runs.RUN_END} AS end_frame",
        f"({runs.RUN_END} - {runs.RUN_START} + 1) / {config.frames_per_second} AS duration_sec",
        "n_frames",
        "misfit",
    )


def _merge_consecutive_runs(
    segments: DataFrame, key: str, agg_expr: Column
) -> DataFrame:
    """Merge a team's consecutive windows or segments with the same `key` into one row."""
    fitted_frames = F.sum(when(col("misfit").isNotNull(), col("n_frames")))
    return (
        runs.assign_run_ids(segments, TEAM_HALF_KEYS, runs.RUN_START, [key])
        .groupBy(*TEAM_HALF_KEYS, runs.RUN, key)
        .agg(
            agg_expr,
            F.min(runs.RUN_START).alias(runs.RUN_START),
            F.max(runs.RUN_END).alias(runs.RUN_END),
            F.sum("n_frames").alias("n_frames"),
            try_divide(F.sum(col("misfit") * col("n_frames")), fitted_frames).alias(
                "misfit"
            ),
        )
    )


def _aggregate_window_positions(positions: DataFrame, window_frames: int) -> DataFrame:
    """Compute the mean `x`, its non-null count `n_frames` and the frame range per player and window."""
    player_positions = deduplicate_positions(
        filter_entities(positions, "player").select(
            *TEAM_HALF_KEYS, "person_id", "frame_id", "x"
        )
    )
    return player_positions.groupBy(
        *TEAM_HALF_KEYS,
        "person_id",
        bucket_index(col("frame_id"), window_frames).alias("window"),
    ).agg(
        avg("x").alias("x"),
        count("x").alias("n_frames"),
        F.min("frame_id").alias("first"),
        F.max("frame_id").alias("last"),
    )


def _compute_outfield_depths(
    mean_positions: DataFrame, keeper_metres: float
) -> DataFrame:
    """Compute the frame range and ascending `depths`, one per outfield slot, for each team and window.

    The depths are quantiles of the players' depths, weighted by presence. A substitute and the replaced player
    therefore share one slot, and a spurious reading gets none. Each player's depth is relative to the team's
    centre and smoothed with a three-window rolling median, which removes spikes but preserves lasting changes.
    """
    team_window = Window.partitionBy(*_WINDOW_KEYS)
    is_outfield = col("depth") >= F.min("depth").over(team_window) + keeper_metres
    presence = when(
        is_outfield, try_divide("n_frames", F.max("n_frames").over(team_window))
    )
    centre = try_divide(
        F.sum(col("depth") * col("presence")).over(team_window),
        F.sum("presence").over(team_window),
    )
    rolling_window = (
        Window.partitionBy(*TEAM_HALF_KEYS, "person_id")
        .orderBy("window")
        .rangeBetween(-1, 1)
    )
    weighted_depths = (
        mean_positions.withColumn("depth", col("x") * col("attacking_direction"))
        .withColumn("presence", presence)
        .withColumn("depth", col("depth") - centre)
        .withColumn("depth", percentile("depth", 0.5).over(rolling_window))
        .withColumn(
            "filled", F.sum("presence").over(team_window.orderBy("depth", "person_id"))
        )
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.min("first").alias(runs.RUN_START),
            F.max("last").alias(runs.RUN_END),
            F.max("n_frames").alias("n_frames"),
            F.round(F.sum("presence")).cast("int").alias("n"),
            sort_array(collect_list(struct("filled", "depth"))).alias("players"),
        )
    )
    quantiles = "transform(sequence(1, n), place -> get(filter(players, p -> p.filled >= place - 0.5), 0).depth)"
    return weighted_depths.withColumn(
        "depths", expr(f"if(n >= {_MIN_OUTFIELD}, {quantiles}, NULL)")
    ).drop("players")


def _score_candidate_formations(depths: DataFrame) -> DataFrame:
    """Return the `name` and `misfit` of each candidate formation per window; both are null without `depths`.

    The lines end after slots `a`, `b`, `c` and `n`, where `c = n` gives three lines. The misfit is derived
    from the correlation between a player's depth and their line index.
    """
    sum_sql = "aggregate({}, 0D, (total, value) -> total + {})".format
    depth_stats = depths.withColumn(
        "mean", expr(f"{sum_sql('depths', 'value')} / array_size(depths)")
    ).selectExpr(
        "*",
        f"{sum_sql('depths', 'pow(value - mean, 2)')} AS spread",
        f"transform(depths, (_, at) -> {sum_sql('slice(depths, at + 2, n)', 'value - mean')}) AS beyond",
    )
    covariance = (
        "(element_at(beyond, a) + element_at(beyond, b) + element_at(beyond, c))"
    )
    line_sum_squares = (
        "(n - a + 3 * (n - b) + 5 * (n - c) - pow(3 * n - a - b - c, 2) / n)"
    )
    return (
        depth_stats.withColumn(
            "a", expr("explode_outer(sequence(1, array_size(depths) - 2))")
        )
        .withColumn("b", expr("explode_outer(sequence(a + 1, n - 1))"))
        .withColumn("c", expr("explode_outer(sequence(b + 1, n))"))
        .selectExpr(
            "*",
            "concat_ws('-', a, b - a, c - b, nullif(n - c, 0)) AS name",
            f"sqrt(abs(1 - try_divide(pow({covariance}, 2), spread * {line_sum_squares}))) AS misfit",
        )
    )


def _with_smoothed_formation(windows: DataFrame, radius: int) -> DataFrame:
    """Add `formation`, chosen by a weighted vote on `name` among the windows within `radius`."""
    rolling_window = (
        Window.partitionBy(*TEAM_HALF_KEYS)
        .orderBy("window")
        .rangeBetween(-radius, radius)
    )
    votes = collect_list(
        when(col("name").isNotNull(), struct("window", "name", "n_frames"))
    ).over(rolling_window)
    weight = f"if(vote.name = candidate, vote.n_frames * ({radius + 1} - abs(vote.window - window)), 0)"
    candidate_score = f"struct(aggregate(votes, 0L, (total, vote) -> total + {weight}) AS weight, candidate AS name)"
    top_formation = expr(
        f"array_max(transform(array_distinct(votes.name), candidate -> {candidate_score})).name"
    )
    return windows.withColumn("votes", votes).withColumn("formation", top_formation)
