"""Predict playing positions from tracking data, for substitutes and others with no position on the roster."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pitchflow.models.crossfit import cross_fit
from pitchflow.operators.directions import TEAM_HALF_KEYS
from pitchflow.operators.lookups import get_roster_entries
from pitchflow.operators.positions import MATCH_PERSON_KEY, filter_entities

_OUTPUT_COLUMNS = (*MATCH_PERSON_KEY, "avg_x_norm", "avg_y_norm", "playing_position")


def compute_mean_positions(bronze: DataFrame) -> DataFrame:
    """Compute each player's mean position per match, both on the pitch and relative to the team's per-half centroid."""
    axes = ("x_norm", "y_norm")
    half_totals = (
        filter_entities(bronze, "non_ball")
        .dropna(subset=["attacking_direction", *axes])
        .groupBy(*TEAM_HALF_KEYS, "person_id")
        .agg(count("*").alias("rows"), *(F.sum(axis).alias(axis) for axis in axes))
    )
    team_window = Window.partitionBy(*TEAM_HALF_KEYS)
    row_share = col("rows") / F.sum("rows").over(team_window)
    centred = half_totals.withColumns(
        {
            f"offset_{axis}": col(axis) - row_share * F.sum(axis).over(team_window)
            for axis in axes
        }
    )
    return centred.groupBy(*MATCH_PERSON_KEY).agg(
        *((F.sum(axis) / F.sum("rows")).alias(f"avg_{axis}") for axis in axes),
        *(
            (F.sum(f"offset_{axis}") / F.sum("rows")).alias(f"offset_{axis}")
            for axis in axes
        ),
    )


def player_role_model(bronze: DataFrame, players: DataFrame) -> DataFrame:
    """Return each tracked player's roster position and predicted position.

    Uses Gaussian naive Bayes on the player's offset from the team centroid. Centring controls for
    how far up the pitch the whole team played.
    """
    examples = compute_mean_positions(bronze).join(
        get_roster_entries(players, "playing_position"), list(MATCH_PERSON_KEY), "left"
    )
    return cross_fit(examples, "playing_position", _predict_positions)


def _predict_positions(
    training: DataFrame, size: int, held_out: DataFrame
) -> DataFrame:
    if not size:
        return held_out.select(
            *_OUTPUT_COLUMNS, lit(None).cast("string").alias("predicted_position")
        )
    pipeline_stages = [
        StringIndexer(
            inputCol="playing_position", outputCol="label", handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=["offset_x_norm", "offset_y_norm"], outputCol="features"
        ),
        NaiveBayes(modelType="gaussian"),
    ]
    model = Pipeline(stages=pipeline_stages).fit(training)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_position",
        labels=model.stages[0].labels,
    )
    return label_decoder.transform(model.transform(held_out)).select(
        *_OUTPUT_COLUMNS, "predicted_position"
    )
