"""Probability models for goals, pass completion and zone transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    lag,
    lit,
    log,
    posexplode,
    signum,
    sqrt,
)

from pitchflow.functions.geometry import ZONES
from pitchflow.models.crossfit import predict_class_probabilities
from pitchflow.operators.events import (
    COMPLETED,
    UNSUCCESSFUL,
    get_detail_attribute,
    extract_distinct_plays,
    has_detail_element,
)
from pitchflow.operators.gold import POSSESSION_KEY, STAGE_KEY
from pitchflow.reports.passing import PLAY_COORDINATE_COLUMNS, play_length
from pitchflow.reports.transitions import END, LOST, stage_outcome

OUTCOMES = (*ZONES, LOST)

# Features that are known at the time of the shot or play.
_SHOT_FEATURES = (
    "_DistanceToGoal",
    "_AngleToGoal",
    "_AmountOfDefenders",
    "_Pressure",
    "_TypeOfShot",
    "_InsideBox",
)
_PLAY_FEATURES = (
    "height",
    "distance",
    "play_origin",
    "penalty_box",
    "pass_direction",
    "cross_side",
)


def shot_goal_model(events: DataFrame) -> DataFrame:
    """Predict each shot's goal probability (xG) from its location and context."""
    shots = (
        events.filter(has_detail_element(events, "ShotAtGoal"))
        .select(
            "event_id",
            "match_id",
            has_detail_element(events, "ShotAtGoal", "SuccessfulShot").alias("is_goal"),
            *(
                get_detail_attribute(events, "ShotAtGoal", feature).alias(
                    feature.lstrip("_")
                )
                for feature in _SHOT_FEATURES
            ),
        )
        .distinct()
    )
    numeric_features = {
        "range": _log_ratio(col("DistanceToGoal"), typical=15),
        "angle": _log_ratio(col("AngleToGoal"), typical=20),
        "defenders": (col("AmountOfDefenders") - 2) / 3,
        "pressure": col("Pressure") - 0.5,
    }
    categorical_features = {"body_part": col("TypeOfShot"), "in_box": col("InsideBox")}
    return predict_class_probabilities(
        shots, col("is_goal"), 2, numeric_features, categorical_features
    ).selectExpr(
        "event_id", "match_id", "is_goal", "probabilities[1] AS goal_probability"
    )


def pass_completion_model(events: DataFrame) -> DataFrame:
    """Predict each evaluated play's completion probability, as a baseline for rating players."""
    plays = (
        extract_distinct_plays(
            events,
            "match_id",
            "team",
            "player",
            "evaluation",
            *PLAY_COORDINATE_COLUMNS,
            *_PLAY_FEATURES,
        )
        .filter(col("evaluation").isin(COMPLETED, UNSUCCESSFUL))
        .withColumn("completed", col("evaluation") == COMPLETED)
    )
    numeric_features = {"length": (play_length() - 25) / 15}
    categorical_features = {
        feature: col(feature) for feature in ("play_context", *_PLAY_FEATURES)
    }
    return predict_class_probabilities(
        plays, col("completed"), 2, numeric_features, categorical_features
    ).selectExpr(
        "event_id",
        "play_context",
        "match_id",
        "team",
        "player",
        "completed",
        "probabilities[1] AS completion_probability",
    )


def player_pass_ratings(predictions: DataFrame) -> DataFrame:
    """Compare each player's actual and expected completions, given the output of `pass_completion_model`.

    `z_score` is the difference in standard deviations, so players with different play counts are comparable.
    """
    probability = col("completion_probability")
    residual = count_if("completed") - F.sum(probability)
    return (
        predictions.dropna(subset=["team", "player"])
        .groupBy("team", "player")
        .agg(
            count("*").alias("n_plays"),
            count_if("completed").alias("n_completed"),
            F.sum(probability).alias("expected_completed"),
            (residual / sqrt(F.sum(probability * (1 - probability)))).alias("z_score"),
        )
    )


def next_zone_model(stages: DataFrame) -> DataFrame:
    """Predict the probability of each next zone and of losing the ball, for each stage with a successor.

    Features include the previous zone, whether the ball was approaching the goal, its minimum distance to
    either goal, and whether play was interrupted.
    """
    previous_zone = lag("possession_zone", default="won").over(
        Window.partitionBy(*POSSESSION_KEY).orderBy("stage_id")
    )
    transitions = stages.select(
        *STAGE_KEY,
        "possession_zone",
        "num_frames",
        "interruption_frames",
        "cumulative_score",
        "min_ball_distance_target",
        "opponent_min_ball_distance_target",
        previous_zone.alias("came_from"),
        stage_outcome().alias("actual"),
    ).filter(col("actual") != END)

    def cross_with_zone(feature: Column) -> Column:
        return concat_ws("|", "possession_zone", feature.cast("string"))

    categorical_features = {
        "zone": col("possession_zone"),
        "stopped": col("interruption_frames") > 0,
        "entry": cross_with_zone(col("came_from")),
        "trend": cross_with_zone(signum("cumulative_score")),
        "reach": cross_with_zone(floor(col("min_ball_distance_target") / 5)),
        "retreat": cross_with_zone(floor(col("opponent_min_ball_distance_target") / 5)),
    }
    numeric_features = {"length": _log_ratio(col("num_frames"), typical=25)}
    outcomes = lit(list(OUTCOMES))
    label = array_position(outcomes, col("actual")) - 1
    return (
        predict_class_probabilities(
            transitions,
            label,
            len(OUTCOMES),
            numeric_features,
            categorical_features,
            penalty=2.0,
        )
        .select(
            *STAGE_KEY,
            "actual",
            posexplode("probabilities").alias("index", "probability"),
        )
        .withColumn("outcome", get(outcomes, "index"))
        .selectExpr(
            *STAGE_KEY, "outcome", "outcome = actual AS happened", "probability"
        )
    )


def _log_ratio(value: Column, typical: float) -> Column:
    return log((F.abs(value) + 1) / (typical + 1))
