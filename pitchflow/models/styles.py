"""Cluster possessions by playing style."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, when

from pitchflow.functions.geometry import LANES, THIRDS
from pitchflow.operators.gold import POSSESSION_KEY
from pitchflow.session import materialize

STYLE_FEATURES = (
    "log_frames",
    "n_stages",
    "first_third_share",
    "final_third_share",
    "centre_share",
)


def build_style_features(stages: DataFrame) -> DataFrame:
    """Compute each possession's length and its share of frames in the first third, final third and centre lane."""
    zone = col("possession_zone")

    def frame_share(condition: Column) -> Column:
        return F.sum(when(condition, col("num_frames")).otherwise(0)) / F.sum(
            "num_frames"
        )

    return stages.groupBy(*POSSESSION_KEY, "team_id").agg(
        log(F.sum("num_frames")).alias("log_frames"),
        count("*").alias("n_stages"),
        frame_share(zone.startswith(THIRDS[0])).alias("first_third_share"),
        frame_share(zone.startswith(THIRDS[2])).alias("final_third_share"),
        frame_share(zone.endswith(LANES[1])).alias("centre_share"),
    )


def possession_style_clusters(
    stages: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the output of `build_style_features` with a `cluster` from k-means on the standardised features."""
    possessions = materialize(build_style_features(stages))
    if len(possessions.select(*STYLE_FEATURES).distinct().take(2)) < 2:
        return possessions.withColumn("cluster", lit(0))
    pipeline_stages = [
        VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        KMeans(k=n_clusters, seed=seed, tol=1e-2, predictionCol="cluster"),
    ]
    return (
        Pipeline(stages=pipeline_stages)
        .fit(possessions)
        .transform(possessions)
        .select(*possessions.columns, "cluster")
    )
