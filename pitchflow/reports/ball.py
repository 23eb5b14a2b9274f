"""Ball reports: possession, ball status, carries and distance to the ball."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    nullifzero,
    row_number,
    struct,
    transform,
    when,
)

from pitchflow.config import ALIVE, BALL, DEAD, DEFAULT, GUEST, HOME, Config
from pitchflow.functions.entities import is_ball
from pitchflow.functions.geometry import distance
from pitchflow.functions.rounding import percentage
from pitchflow.operators.blocks import (
    BLOCK_COLUMN,
    frame_block,
    ensure_block_partitioning,
)
from pitchflow.operators.bronze import ball_distance
from pitchflow.operators.frames import ball_column, nest_frames
from pitchflow.operators.lookups import join_match_summaries
from pitchflow.operators.positions import (
    SECTION_KEY,
    get_ball_positions,
    filter_entities,
)
from pitchflow.operators.runs import (
    RUN,
    RUN_END,
    RUN_START,
    Measure,
    aggregate_runs,
    count_rows,
)

BALL_STATE_COLUMNS = ("ball_possession", "ball_status")


def compute_possession_share(positions: DataFrame, match_info: DataFrame) -> DataFrame:
    """Compute each side's percentage of live-ball rows per match; null unless both sides had possession."""
    side = col("ball_possession")
    counts = (
        filter_entities(positions, "ball")
        .filter(col("ball_status") == ALIVE)
        .groupBy("match_id")
        .agg(
            nullifzero(count_if(side == HOME)).alias("home"),
            nullifzero(count_if(side == GUEST)).alias("guest"),
        )
    )
    total = col("home") + col("guest")
    return join_match_summaries(counts, match_info).select(
        "match_id",
        "match_title",
        "home_team_id",
        "guest_team_id",
        percentage(col("home"), total).alias("home_pct"),
        percentage(col("guest"), total).alias("guest_pct"),
    )


def summarize_ball_status(positions: DataFrame) -> DataFrame:
    """Compute the share of ball rows and the speed and displacement statistics for each ball status."""
    metrics = {
        f"{agg_func.__name__}_{measure}": agg_func(measure)
        for measure in ("speed", "distance")
        for agg_func in (F.min, F.max, avg)
    }
    by_status = (
        filter_entities(positions, "ball")
        .groupBy("ball_status")
        .agg(
            count("*").alias("n_rows"),
            count("speed").alias("n_speed"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    share = percentage(col("n_rows"), F.sum("n_rows").over(Window.partitionBy(lit(0))))
    return by_status.select(
        "ball_status", "n_rows", share.alias("pct"), "n_speed", *metrics
    )


def find_ball_transitions(positions: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Return ball rows whose possession or status differs from the previous ball row in the match.

    A change to or from null does not count as a transition.
    """
    first_row = Measure(
        "min", struct("frame_id", "timestamp", *BALL_STATE_COLUMNS, "x", "y", "speed")
    )
    state_runs = aggregate_runs(
        ensure_block_partitioning(get_ball_positions(positions), config),
        ["match_id"],
        col("frame_id"),
        BALL_STATE_COLUMNS,
        {"first": first_row},
    )
    match_window = Window.partitionBy("match_id").orderBy(RUN)
    side_changed, status_changed = (
        col(column) != lag(column).over(match_window) for column in BALL_STATE_COLUMNS
    )
    return (
        state_runs.withColumn("changed", side_changed | status_changed)
        .filter("changed")
        .select("match_id", "first.*")
    )


def detect_ball_carries(
    positions: DataFrame,
    max_distance: float = 1.5,
    max_height: float = 2.0,
    config: Config = DEFAULT,
) -> DataFrame:
    """Detect ball carries by individual players, each with its `outcome` and the next carrier.

    The carrier is the nearest player within `max_distance` of a live ball no higher than `max_height`.
    A carry ends when a team-mate (`pass`) or an opponent (`lost`) becomes the carrier, the ball goes dead
    (`stoppage`) or the half ends (`end`).
    """

    def to_carrier_candidate(entity: Column) -> Column:
        distance_to_ball = distance(
            entity["x"], entity["y"], col(ball_column("x")), col(ball_column("y"))
        )
        candidate = struct(
            distance_to_ball.alias("gap"),
            *(entity[name].alias(name) for name in ("person_id", "team_id")),
        )
        return when(
            (entity["team_id"] != BALL) & (distance_to_ball <= max_distance), candidate
        )

    status = col(ball_column("ball_status"))
    height = col(ball_column("z"))
    is_playable = (status == ALIVE) & (height.isNull() | (height <= max_height))
    frames = (
        nest_frames(
            filter_entities(positions, "non_referee"),
            ("x", "y"),
            ("x", "y", "z", "ball_status"),
        )
        .withColumn(
            "carrier",
            explode(
                array(
                    when(
                        is_playable,
                        array_min(transform("entities", to_carrier_candidate)),
                    )
                )
            ),
        )
        .filter(col("carrier").isNotNull() | (status == DEAD))
        .select(
            *SECTION_KEY,
            "frame_id",
            frame_block(config).alias(BLOCK_COLUMN),
            "carrier.team_id",
            "carrier.person_id",
        )
    )
    # Dead-ball frames form runs with a null person_id.
    measures = {"num_frames": count_rows()}
    carrier_runs = aggregate_runs(
        frames, SECTION_KEY, col("frame_id"), ["team_id", "person_id"], measures
    )
    next_carrier = lead(struct("team_id", "person_id")).over(
        Window.partitionBy(*SECTION_KEY).orderBy(RUN)
    )
    return (
        carrier_runs.withColumn("next", next_carrier)
        .filter("person_id IS NOT NULL")
        .selectExpr(
            *SECTION_KEY,
            f"{RUN_START} AS start_frame",
            f"{RUN_END} AS end_frame",
            "num_frames",
            "team_id",
            "person_id",
            """CASE WHEN next IS NULL THEN 'end' WHEN next.person_id IS NULL THEN 'stoppage'
                WHEN next.team_id = team_id THEN 'pass' ELSE 'lost' END AS outcome""",
            "next.person_id AS next_person_id",
        )
    )


def nearest_to_ball(positions: DataFrame) -> DataFrame:
    """Rank the players and referees in each frame by distance to the ball, breaking ties by `person_id`."""
    frame_key = ("frame_id", "match_id")
    frames = nest_frames(
        positions.dropna(subset=["x", "y"]),
        ["x", "y"],
        of_ball=["x", "y"],
        keys=frame_key,
    )
    return (
        frames.filter("frame_ball_x IS NOT NULL")
        .select("*", inline("entities"))
        .filter(~is_ball())
        .select(
            "match_id",
            "frame_id",
            "team_id",
            "person_id",
            ball_distance().alias("ball_distance"),
        )
        .withColumn(
            "distance_rank",
            row_number().over(
                Window.partitionBy(*frame_key).orderBy("ball_distance", "person_id")
            ),
        )
    )
