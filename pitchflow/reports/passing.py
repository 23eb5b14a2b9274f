"""Passing reports: pass networks, player centrality and expected threat by zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from pitchflow.config import DEFAULT, FIRST_HALF, SECOND_HALF, Config
from pitchflow.functions.geometry import length, zone_id_at
from pitchflow.functions.rounding import round_half_up
from pitchflow.operators.directions import attach_direction
from pitchflow.operators.equations import (
    MAX_UNKNOWNS_PER_TASK,
    solve_small_systems,
    solve_systems,
)
from pitchflow.operators.events import (
    COMPLETED,
    get_detail_attribute,
    extract_distinct_plays,
    has_detail_element,
)
from pitchflow.operators.lookups import attach_match_context
from pitchflow.session import materialize

PLAY_COORDINATE_COLUMNS = (
    "x_source_position",
    "y_source_position",
    "x_position",
    "y_position",
)


def play_length() -> Column:
    """Return the distance between a play's source and target positions."""
    from_x, from_y, to_x, to_y = map(col, PLAY_COORDINATE_COLUMNS)
    return length(to_x - from_x, to_y - from_y)


def pass_network(events: DataFrame) -> DataFrame:
    """Aggregate completed plays across all matches into one edge per team, player and recipient."""
    edges = (
        extract_distinct_plays(
            events,
            "match_id",
            "team",
            "player",
            "recipient",
            "evaluation",
            *PLAY_COORDINATE_COLUMNS,
        )
        .filter(col("evaluation") == COMPLETED)
        .filter("team IS NOT NULL AND player != recipient")
        .groupBy("team", "player", "recipient")
        .agg(
            count("*").alias("n_plays"),
            count_distinct("match_id").alias("n_matches"),
            avg(play_length()).alias("avg_length"),
        )
    )
    share = col("n_plays") / F.sum("n_plays").over(Window.partitionBy("team", "player"))
    return edges.select(
        "team",
        "player",
        "recipient",
        "n_plays",
        "n_matches",
        share.alias("share"),
        "avg_length",
    )


def compute_pass_network_rank(
    network: DataFrame, damping: float = 0.85, max_unknowns: int = MAX_UNKNOWNS_PER_TASK
) -> DataFrame:
    """Compute each player's weighted PageRank within their team from the output of `pass_network`.

    Teleportation and dangling nodes (players who never pass) both distribute weight uniformly. The ranks
    are therefore proportional to the solution of x = 1 + damping * (incoming shares of x).
    """
    edges = materialize(
        network.select("team", "player", "recipient", "n_plays", "share")
    )
    nodes = (
        edges.selectExpr(
            "team",
            "stack(2, player, n_plays, 0L, recipient, 0L, n_plays) AS (unknown, made, got)",
        )
        .groupBy("team", "unknown")
        .agg(F.sum("made").alias("plays_made"), F.sum("got").alias("plays_received"))
    )
    edge_terms = edges.select(
        "team",
        col("recipient").alias("unknown"),
        col("player").alias("depends_on"),
        (col("share") * damping).alias("weight"),
    )
    teleport_terms = nodes.select("team", "unknown", lit(1.0).alias("weight"))
    ranks = materialize(
        solve_systems(
            edge_terms.unionByName(teleport_terms, allowMissingColumns=True),
            "team",
            max_unknowns,
        )
    )
    totals = ranks.groupBy("team").agg(F.sum("value").alias("total"))
    return (
        nodes.join(ranks, ["team", "unknown"])
        .join(totals, "team")
        .selectExpr(
            "team",
            "unknown AS person_id",
            "plays_made",
            "plays_received",
            "value / total AS centrality",
        )
    )


def compute_zone_threat(
    events: DataFrame,
    positions: DataFrame,
    match_info: DataFrame,
    config: Config = DEFAULT,
) -> DataFrame:
    """Compute expected threat (xT): the probability that a chain of completed plays from a zone ends in a goal.

    Attacking directions are inferred from the tracking data. Actions that cannot be oriented are dropped.
    """
    frame = col("calculated_frame")
    half = when(frame < config.second_half_start, FIRST_HALF).when(
        frame < config.extra_time_start, SECOND_HALF
    )
    actions = attach_match_context(
        _extract_ball_actions(events).withColumn("game_section", half),
        match_info,
        config,
    )
    oriented_actions = attach_direction(
        actions, positions, match_info, config, team="team"
    ).dropna(
        subset=["attacking_direction", "pitch_x", "pitch_y", *PLAY_COORDINATE_COLUMNS]
    )

    def get_normalized_zone_id(x_column: str, y_column: str) -> Column:
        should_flip = col("attacking_direction") == -1
        point = (
            when(should_flip, round_half_up(col(extent) - col(coord), 2)).otherwise(
                col(coord)
            )
            for coord, extent in ((x_column, "pitch_x"), (y_column, "pitch_y"))
        )
        return zone_id_at(*point, config)

    outcomes = oriented_actions.groupBy(
        get_normalized_zone_id(*PLAY_COORDINATE_COLUMNS[:2]).alias("unknown"),
        when(
            col("evaluation") == COMPLETED,
            get_normalized_zone_id(*PLAY_COORDINATE_COLUMNS[2:]),
        ).alias("depends_on"),
    ).agg(
        count("*").alias("actions"),
        count("scored").alias("shots"),
        count_if("scored").alias("goals"),
    )
    source_zone_window = Window.partitionBy("unknown")
    totals = {
        f"n_{name}": F.sum(name).over(source_zone_window)
        for name in ("actions", "shots", "goals")
    }
    successes = when(isnull("depends_on"), col("goals")).otherwise(col("actions"))
    terms = materialize(
        outcomes.withColumns(totals).withColumns(
            {"pitch": lit(0), "weight": successes / col("n_actions")}
        )
    )
    zones = terms.select("unknown", *totals).distinct()
    return zones.join(solve_small_systems(terms, "pitch"), "unknown").selectExpr(
        "unknown AS zone_id", *totals, "value AS threat"
    )


def _extract_ball_actions(events: DataFrame) -> DataFrame:
    """Union the deduplicated plays and shots.

    Shots use their event position as the source position. `scored` is null for plays.
    """
    plays = extract_distinct_plays(
        events,
        "match_id",
        "calculated_frame",
        "team",
        "evaluation",
        *PLAY_COORDINATE_COLUMNS,
    )
    shots = events.filter(has_detail_element(events, "ShotAtGoal")).select(
        "event_id",
        "match_id",
        "calculated_frame",
        get_detail_attribute(events, "ShotAtGoal", "_Team").alias("team"),
        has_detail_element(events, "ShotAtGoal", "SuccessfulShot").alias("scored"),
        "x_position",
        "y_position",
        col("x_position").alias("x_source_position"),
        col("y_position").alias("y_source_position"),
    )
    return plays.unionByName(shots.distinct(), allowMissingColumns=True)
