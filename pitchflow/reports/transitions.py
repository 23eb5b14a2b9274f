"""Ball transitions between zones, derived from consecutive rows of the flat stage table.

Window partitions cover the stages of one half: typically a few hundred rows, bounded by the half's frame count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    lead,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.geometry import THIRDS, zone_id
from pitchflow.functions.rounding import from_fixed_point, to_fixed_point
from pitchflow.operators.equations import solve_small_systems
from pitchflow.operators.gold import POSSESSION_KEY
from pitchflow.operators.positions import SECTION_KEY
from pitchflow.operators.ranking import exclusive_prefix_sum, top_k
from pitchflow.session import materialize

# Stage outcomes other than a transition to another zone.
LOST = "lost"
END = "end"


def stage_order_window() -> WindowSpec:
    """Return a window partitioned by match half and ordered by stage."""
    return Window.partitionBy(*SECTION_KEY).orderBy("stage_id")


def stage_outcome() -> Column:
    """Return the next zone if the team keeps possession, `lost` on a turnover, or `end` for a half's last stage."""
    next_team = lead("team_id").over(stage_order_window())
    return (
        when(next_team.isNull(), END)
        .when(next_team != col("team_id"), LOST)
        .otherwise(lead("possession_zone").over(stage_order_window()))
    )


def build_zone_transition_matrix(stages: DataFrame) -> DataFrame:
    """Compute the count, share and mean stage duration of each outcome per team and zone."""
    transitions = (
        stages.withColumns(
            {"from_zone": col("possession_zone"), "outcome": stage_outcome()}
        )
        .groupBy("team_id", "from_zone", "outcome")
        .agg(
            count("*").alias("n_stages"), avg("duration_sec").alias("avg_duration_sec")
        )
    )
    share = col("n_stages") / F.sum("n_stages").over(
        Window.partitionBy("team_id", "from_zone")
    )
    return transitions.select(
        "team_id",
        "from_zone",
        "outcome",
        "n_stages",
        share.alias("share"),
        "avg_duration_sec",
    )


def build_possession_routes(stages: DataFrame) -> DataFrame:
    """Build each possession's zone sequence, such as `2>5>8`, with its length and progress toward goal."""
    steps = stages.withColumns(
        {
            "step": struct(
                "stage_id", zone_id(col("possession_zone")).cast("string").alias("zone")
            ),
            "elapsed": exclusive_prefix_sum("num_frames", POSSESSION_KEY, ["stage_id"]),
        }
    )
    in_final_third = col("possession_zone").startswith(THIRDS[-1])
    return steps.groupBy(*POSSESSION_KEY, "team_id").agg(
        array_join(sort_array(collect_list("step"))["zone"], ">").alias("route"),
        count("*").alias("n_stages"),
        F.min("start_frame").alias("start_frame"),
        F.max("end_frame").alias("end_frame"),
        F.sum("num_frames").alias("num_frames"),
        from_fixed_point(F.sum(to_fixed_point(col("cumulative_score")))).alias(
            "total_score"
        ),
        F.min("min_ball_distance_target").alias("min_goal_distance"),
        F.min(when(in_final_third, col("elapsed"))).alias("frames_to_final_third"),
    )


def find_frequent_zone_routes(
    stages: DataFrame, length: int = 3, k: int = 10
) -> DataFrame:
    """Return each team's top `k` patterns of `length` consecutive zones within a possession.

    Patterns are ranked by the number of possessions that contain them.
    """
    possession_window = Window.partitionBy(*POSSESSION_KEY).orderBy("stage_id")
    zone = zone_id(col("possession_zone"))
    zones = [
        zone,
        *(lead(zone, offset).over(possession_window) for offset in range(1, length)),
    ]
    patterns = (
        stages.withColumn(
            "pattern", when(zones[-1].isNotNull(), concat_ws(">", *zones))
        )
        .filter("pattern IS NOT NULL")
        .groupBy(*POSSESSION_KEY, "team_id", "pattern")
        .agg(count("*").alias("occurrences"))
        .groupBy("team_id", "pattern")
        .agg(
            count("*").alias("n_possessions"),
            F.sum("occurrences").alias("n_occurrences"),
        )
    )
    order_by = [desc("n_possessions"), desc("n_occurrences"), "pattern"]
    return top_k(patterns, order_by, k, per=["team_id"]).select(
        "team_id", "place", "pattern", "n_possessions", "n_occurrences"
    )


def summarize_turnovers_by_zone(
    stages: DataFrame, quick_regain_seconds: float = 5, config: Config = DEFAULT
) -> DataFrame:
    """Summarize turnovers and the time to regain possession per team and zone.

    Possessions alternate between the teams, so the next one marks the loss and the one after it the regain.
    """
    possessions = stages.groupBy(*POSSESSION_KEY, "team_id").agg(
        max_by("possession_zone", "stage_id").alias("possession_zone"),
        F.min("start_frame").alias("start"),
    )
    section_window = Window.partitionBy(*SECTION_KEY).orderBy("possession_id")
    lost_at, regained_at = (
        lead("start", offset).over(section_window) for offset in (1, 2)
    )
    return (
        possessions.withColumns(
            {"lost": lost_at.isNotNull(), "delay": regained_at - lost_at}
        )
        .filter("lost")
        .groupBy("team_id", "possession_zone")
        .agg(
            count("*").alias("n_losses"),
            count("delay").alias("n_regained"),
            count_if(
                col("delay") <= quick_regain_seconds * config.frames_per_second
            ).alias("n_quick_regains"),
            (avg("delay") / config.frames_per_second).alias("avg_delay_sec"),
        )
    )


def compute_zone_reach_probability(
    stages: DataFrame, target_zone: str = "final-third_centre"
) -> DataFrame:
    """Compute the probability that a possession reaches `target_zone`, per team and starting zone.

    Zone transitions are modelled as an absorbing Markov chain.
    """
    transitions = materialize(
        build_zone_transition_matrix(stages).withColumnRenamed("from_zone", "unknown")
    )
    is_target_zone = col("unknown") == target_zone
    terms = transitions.select(
        "team_id",
        "unknown",
        when(~is_target_zone, col("outcome")).alias("depends_on"),
        when(is_target_zone, 1.0).otherwise(col("share")).alias("weight"),
    ).distinct()
    zones = transitions.groupBy("team_id", "unknown").agg(
        F.sum("n_stages").alias("n_stages")
    )
    return zones.join(
        solve_small_systems(terms, "team_id"), ["team_id", "unknown"]
    ).select(
        "team_id",
        col("unknown").alias("possession_zone"),
        "n_stages",
        least("value", lit(1.0)).alias("reach_probability"),
    )
