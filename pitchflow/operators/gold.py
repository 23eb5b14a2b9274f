"""Gold layer: possessions, play state runs and per-zone possession stages."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    first,
    get,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions import geometry
from pitchflow.functions.clock import duration_columns
from pitchflow.functions.entities import is_active
from pitchflow.functions.rounding import (
    from_fixed_point,
    fixed_point_mean,
    to_fixed_point,
)
from pitchflow.operators import runs
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    ensure_block_partitioning,
    per_frame_window,
)
from pitchflow.operators.positions import SECTION_KEY, filter_entities
from pitchflow.operators.ranking import exclusive_prefix_sum
from pitchflow.operators.runs import Measure
from pitchflow.operators.states import (
    build_ball_states,
    frame_states,
    build_possession_states,
)

# Key columns that identify a stage and a possession.
STAGE_KEY = (*SECTION_KEY, "stage_id")
POSSESSION_KEY = (*SECTION_KEY, "possession_id")

# Stage schema: base columns, then the metrics of the team in possession and of its opponent.
STAGE_COLUMNS = (
    "possession_id",
    "stage_id",
    *SECTION_KEY,
    "cumulative_time",
    "team_id",
    "opponent_id",
    "start_frame",
    "end_frame",
    "num_frames",
    "duration_sec",
    "duration_min",
    "active_frames",
    "interruption_frames",
)
TEAM_METRICS = (
    "possession_zone",
    "cumulative_score",
    "min_ball_distance_target",
    "avg_ball_speed",
    "avg_offside_line",
    "avg_offside_line_perc",
)
OPPONENT_METRICS = tuple(
    metric for metric in TEAM_METRICS if metric != "avg_ball_speed"
)

_STAGE_RUN_KEYS = ("team_id", "possession_zone")
_EXTENT_COLUMNS = (
    "start_frame",
    "end_frame",
    "num_frames",
    "duration_sec",
    "duration_min",
)
_SIDE_PREFIXES = ("", "opponent_")
_OFFSIDE_LINE_COLUMNS = ("offside_line", "offside_line_perc")
_SIDE_COLUMNS = (
    "possession_zone",
    "frame_score",
    "ball_distance_target",
    "offside_line",
    "offside_line_perc",
)


def filter_in_possession(silver: DataFrame, active_only: bool = False) -> DataFrame:
    """Keep the rows of the team in possession, optionally during active play only."""
    in_possession = silver.filter("has_possession")
    return in_possession.filter(is_active()) if active_only else in_possession


def add_opponent_context(silver: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return the in-possession rows with the opponent's id and same-frame metrics as `opponent_` columns."""
    team_frames = ensure_block_partitioning(filter_entities(silver, "non_ball"), config)
    opponent_struct = struct(
        col("team_id").alias("opponent_id"),
        *(col(name).alias(f"opponent_{name}") for name in _SIDE_COLUMNS),
    )
    opponent = first(
        when(~col("has_possession"), opponent_struct), ignorenulls=True
    ).over(per_frame_window())
    return (
        filter_in_possession(team_frames.withColumn("_other", opponent))
        .select("*", "_other.*")
        .drop("_other")
    )


def build_all_possessions(silver: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Build one row per possession, including stoppages, with its duration and the cumulative time in the half."""
    possessions = _aggregate_single_key_runs(
        filter_in_possession(silver), "team_id", {}, config
    )
    return possessions.select(
        "row_num",
        *SECTION_KEY,
        "team_id",
        "group_id",
        *_EXTENT_COLUMNS,
        "cumulative_time",
    )


def build_active_possessions(silver: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Build one row per possession from active frames. A stoppage splits a possession only if the team changes."""
    time_measures = {
        "start_time": Measure("min", "timestamp"),
        "end_time": Measure("max", "timestamp"),
    }
    possessions = _aggregate_single_key_runs(
        filter_in_possession(silver, active_only=True), "team_id", time_measures, config
    )
    return possessions.select(
        "row_num", *SECTION_KEY, "team_id", "group_id", *_EXTENT_COLUMNS, *time_measures
    )


def build_play_state_runs(silver: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Build one row per run of active or interrupted play."""
    frames = (
        ensure_block_partitioning(silver, config)
        .select(*SECTION_KEY, BLOCK_COLUMN, "frame_id", "play_state")
        .distinct()
    )
    state_runs = _aggregate_single_key_runs(frames, "play_state", {}, config)
    return state_runs.select(
        "row_num",
        *SECTION_KEY,
        "play_state",
        "group_id",
        *_EXTENT_COLUMNS,
        "cumulative_time",
    )


def number_possessions(
    stages: DataFrame, order_by: str = "start_frame", id_column: str = "possession_id"
) -> DataFrame:
    """Add a possession id that starts at 1 in each half and increments when the team changes between stages."""
    return runs.assign_run_ids(
        stages, SECTION_KEY, order_by, ["team_id"], name=id_column
    )


def compute_stage_metrics(
    possession_frames: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute one flat row per stage: a run of frames in which one team has possession in one zone.

    `possession_frames` contains the in-possession rows with their opponent context. Sums and means are exact.
    `avg_ball_speed` is the mean speed of that team's deepest player while moving; see
    `compute_true_ball_stage_metrics` for the actual ball speed.
    """
    return merge_partial_stages(
        aggregate_partial_stages(possession_frames, config), config
    )


def aggregate_partial_stages(
    possession_frames: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute partial stage aggregates within each block, as mergeable sums and counts."""
    # Select the field before indexing so that Spark can prune the stored `players` array to these two fields.
    with_speed = possession_frames.withColumn(
        "ball_speed",
        _speed_if_moving(get("players.speed", 0), get("players.distance", 0)),
    )
    return runs.aggregate_partial_runs(
        ensure_block_partitioning(with_speed, config),
        SECTION_KEY,
        col("frame_id"),
        _STAGE_RUN_KEYS,
        _stage_measures(),
    )


def merge_partial_stages(
    partial_stages: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Merge the `aggregate_partial_stages` output for complete halves into flat, numbered stages."""
    derived_columns = {
        "avg_ball_speed": _rounded_mean("ball_speed"),
        "cumulative_score": from_fixed_point(col("score")),
        "opponent_cumulative_score": from_fixed_point(zeroifnull("opponent_score")),
        "stage_id": col(runs.RUN).cast("int"),
    }
    derived_columns |= {
        f"{prefix}avg_{column}": _rounded_mean(prefix + column)
        for prefix in _SIDE_PREFIXES
        for column in _OFFSIDE_LINE_COLUMNS
    }
    stages = _with_durations(
        runs.merge_runs(
            partial_stages, SECTION_KEY, _STAGE_RUN_KEYS, _stage_measures()
        ),
        config,
    )
    return (
        number_possessions(stages)
        .withColumns(derived_columns)
        .select(
            *STAGE_COLUMNS,
            *TEAM_METRICS,
            *(f"opponent_{metric}" for metric in OPPONENT_METRICS),
        )
    )


def pack_metrics(stages: DataFrame) -> DataFrame:
    """Nest the metric columns of flat stages into the `team_metrics` and `opponent_metrics` structs."""
    opponent_columns = (
        col(f"opponent_{metric}").alias(metric) for metric in OPPONENT_METRICS
    )
    return stages.select(
        *STAGE_COLUMNS,
        struct(*TEAM_METRICS).alias("team_metrics"),
        struct(*opponent_columns).alias("opponent_metrics"),
    )


def unpack_metrics(stages: DataFrame) -> DataFrame:
    """Flatten the structs created by `pack_metrics`. Reports expect stages in this flat form."""
    opponent_exprs = (
        f"opponent_metrics.{metric} AS opponent_{metric}" for metric in OPPONENT_METRICS
    )
    return stages.selectExpr(*STAGE_COLUMNS, "team_metrics.*", *opponent_exprs)


def build_possession_zones(silver: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Build the stage table in its storage schema, with metrics nested in structs."""
    return pack_metrics(
        compute_stage_metrics(add_opponent_context(silver, config), config)
    )


def stages_from_positions(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute flat stages directly from raw positions, for use when no intermediate layer is stored."""
    return compute_stage_metrics(
        build_possession_states(frame_states(positions, match_info, config), config),
        config,
    )


def ball_stages(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute flat stages without the player-based averages, at a fraction of the cost of `stages_from_positions`."""
    stages = compute_stage_metrics(
        build_possession_states(
            build_ball_states(positions, match_info, config), config
        ),
        config,
    )
    return stages.drop(
        "avg_ball_speed",
        *(
            f"{prefix}avg_{column}"
            for prefix in _SIDE_PREFIXES
            for column in _OFFSIDE_LINE_COLUMNS
        ),
    )


def compute_true_ball_stage_metrics(
    positions: DataFrame, match_info: DataFrame, config: Config = DEFAULT
) -> DataFrame:
    """Compute each stage's actual mean ball speed and a score that is not distorted by turnovers.

    On a turnover the ball's current coordinates are flipped but its previous ones are not, which
    `cumulative_score` counts as a jump in position. `steady_score` normalizes both with the same direction.
    """
    ball = col("ball")
    prev_coords = [
        geometry.normalize(
            ball[f"prev_{axis}"], col(f"pitch_{axis}"), col("ball_direction")
        )
        for axis in "xy"
    ]
    prev_weight = geometry.proximity_weight(
        geometry.ball_distance_to_goal(*prev_coords, lit(True), config)
    )
    steady_score = geometry.frame_score(col("weight_ball_distance_target"), prev_weight)
    possession_frames = build_possession_states(
        frame_states(positions, match_info, config), config
    )
    measures = {
        "score": Measure("sum", to_fixed_point(col("frame_score"))),
        "steady": Measure("sum", to_fixed_point(steady_score)),
        **_sum_and_count_measures("ball_speed"),
    }
    with_speed = possession_frames.withColumn(
        "ball_speed", _speed_if_moving(ball["speed"], ball["distance"])
    )
    return _aggregate_frame_runs(with_speed, _STAGE_RUN_KEYS, measures, config).select(
        *SECTION_KEY,
        col(runs.RUN).cast("int").alias("stage_id"),
        "team_id",
        from_fixed_point(col("score")).alias("cumulative_score"),
        try_divide(from_fixed_point(col("ball_speed_total")), "ball_speed_count").alias(
            "true_ball_speed"
        ),
        from_fixed_point(col("steady")).alias("steady_score"),
    )


@cache
def _stage_measures() -> dict[str, Measure]:
    measures = {
        "num_frames": runs.count_rows(),
        "active_frames": runs.count_where(is_active()),
        "interruption_frames": runs.count_where(~is_active()),
        "opponent_id": Measure("max", "opponent_id"),
        "opponent_possession_zone": Measure("max", "opponent_possession_zone"),
        **_sum_and_count_measures("ball_speed"),
    }
    for prefix in _SIDE_PREFIXES:
        measures[f"{prefix}score"] = Measure(
            "sum", to_fixed_point(col(f"{prefix}frame_score"))
        )
        measures[f"{prefix}min_ball_distance_target"] = Measure(
            "min", f"{prefix}ball_distance_target"
        )
        for column in _OFFSIDE_LINE_COLUMNS:
            measures |= _sum_and_count_measures(prefix + column)
    return measures


def _speed_if_moving(speed: Column, distance: Column) -> Column:
    return when(distance > 0, speed)


def _sum_and_count_measures(column: str) -> dict[str, Measure]:
    value = col(column)
    return {
        f"{column}_total": Measure("sum", to_fixed_point(value)),
        f"{column}_count": runs.count_where(value.isNotNull()),
    }


def _rounded_mean(column: str) -> Column:
    return fixed_point_mean(col(f"{column}_total"), col(f"{column}_count"), 2)


def _aggregate_frame_runs(
    frames: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    config: Config,
) -> DataFrame:
    """Aggregate runs within each half. Expects one row per frame; missing frames do not split a run."""
    all_measures = {"num_frames": runs.count_rows(), **measures}
    frame_runs = runs.aggregate_runs(
        ensure_block_partitioning(frames, config),
        SECTION_KEY,
        col("frame_id"),
        keys,
        all_measures,
    )
    return _with_durations(frame_runs, config)


def _with_durations(frame_runs: DataFrame, config: Config) -> DataFrame:
    time_columns = {
        **duration_columns(col("num_frames"), config),
        "cumulative_time": runs.running_clock(SECTION_KEY, config),
    }
    return frame_runs.withColumnsRenamed(
        {runs.RUN_START: "start_frame", runs.RUN_END: "end_frame"}
    ).withColumns(time_columns)


def _aggregate_single_key_runs(
    frames: DataFrame, key: str, measures: Mapping[str, Measure], config: Config
) -> DataFrame:
    """Aggregate runs of `key`, numbered per match. `group_id` counts the half's prior frames with another key value."""
    prior_frames = exclusive_prefix_sum("num_frames", SECTION_KEY, ["start_frame"])
    prior_same_key_frames = exclusive_prefix_sum(
        "num_frames", [*SECTION_KEY, key], ["start_frame"]
    )
    return (
        _aggregate_frame_runs(frames, [key], measures, config)
        .withColumn("group_id", (prior_frames - prior_same_key_frames).cast("int"))
        .withColumn("row_num", runs.number_runs(["match_id"]))
    )
