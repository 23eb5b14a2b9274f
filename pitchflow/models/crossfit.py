"""Cross-fitting: split the matches into folds, and predict each fold with a model trained on the others."""

import json
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    from_json,
    get,
    least,
    lit,
    pmod,
    sequence,
    transform,
    unwrap_udt,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pitchflow.session import materialize, run_concurrently

NUM_FOLDS = 5

_NUM_HASHED_FEATURES = 2_048
_MAX_MARGIN = 500.0
_MAX_ITERATIONS = 40

Predictor = Callable[[DataFrame, int, DataFrame], DataFrame]


def cross_fit(
    examples: DataFrame, label: str, predict: Predictor, folds: int = NUM_FOLDS
) -> DataFrame:
    """The union of `predict(training rows, their number, held-out rows)` over all folds.

    Rows without a label are predicted but not trained on. Folds come from a hash of the match id,
    except that the first and the last labelled match are kept apart. A fold thus lacks training rows
    only if no other match has any.
    """
    examples = materialize(examples)
    match = col("match_id")
    first, last = (
        examples.dropna(subset=[label]).agg(F.min(match), F.max(match)).first()
    )
    hashed = pmod(xxhash64(match), lit(folds)) if first != last else lit(1)
    folded = examples.withColumn(
        "fold", when(match == first, 0).when(match == last, 1).otherwise(hashed)
    )
    labelled = dict(folded.groupBy("fold").agg(count(label)).collect()) or {0: 0}

    def predict_fold(fold: int) -> DataFrame:
        held_out = col("fold") == fold
        training = folded.filter(~held_out).dropna(subset=[label])
        return predict(
            training, sum(labelled.values()) - labelled[fold], folded.filter(held_out)
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(examples.sparkSession, predict_fold, labelled),
    )


def predict_class_probabilities(
    examples: DataFrame,
    label: Column,
    classes: int,
    numbers: Mapping[str, Column],
    categories: Mapping[str, Column],
    penalty: float = 1.0,
) -> DataFrame:
    """Add `probabilities`, an array with one entry per class, from cross-fitted logistic regression.

    No preprocessing is learned, so nothing leaks between folds: categories are hashed, and `numbers`
    must be scaled by the caller so that 0 is a typical value, which also stands in for null. The
    `penalty` is the precision of a normal prior on each weight. One imagined example of each class is
    added, which keeps probabilities off 0 and 1 and makes them uniform if there is nothing to learn from.
    """
    inputs = examples.select(
        "*",
        label.cast("double").alias("label"),
        *(
            zeroifnull(value.cast("double")).alias(f"_{name}")
            for name, value in numbers.items()
        ),
        *(value.cast("string").alias(f"_{name}") for name, value in categories.items()),
    )
    hasher = FeatureHasher(
        inputCols=[f"_{name}" for name in categories],
        outputCol="_hashed",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*(f"_{name}" for name in numbers), "_hashed"], outputCol="features"
    )
    featured = assembler.transform(hasher.transform(inputs)).select(
        *examples.columns, "label", "features"
    )

    def predict(training: DataFrame, size: int, held_out: DataFrame) -> DataFrame:
        fitted = array(lit(0.0))
        if size:
            learner = LogisticRegression(
                regParam=penalty / size,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
                tol=1e-4,
            )
            held_out = held_out.withColumn(
                "_odds", _unnormalised_probabilities(learner.fit(training))
            )
            fitted = expr(
                "transform(_odds, odds -> odds / aggregate(_odds, 0D, (total, each) -> total + each))"
            )
        smoothed = transform(
            sequence(lit(0), lit(classes - 1)),
            lambda index: (zeroifnull(get("_fitted", index)) * size + 1)
            / (size + classes),
        )
        return held_out.withColumn("_fitted", fitted).select(
            *examples.columns, smoothed.alias("probabilities")
        )

    declared = featured.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )
    return cross_fit(declared, "label", predict)


def _unnormalised_probabilities(model: LogisticRegressionModel) -> Column:
    """A number for each class that is proportional to its probability, from the model's coefficients.

    The model itself holds the session, which cannot be sent to tasks once it has observed a query.
    """
    weights = model.coefficientMatrix.toArray().tolist()
    intercepts = model.interceptVector.toArray().tolist()
    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], sequence(lit(0), lit(model.numFeatures - 1)))

    def margin_of(coefficients: list[float], intercept: float) -> Column:
        table = from_json(lit(json.dumps(coefficients)), "array<double>")
        terms = zip_with(
            indices, vector["values"], lambda index, value: get(table, index) * value
        )
        return aggregate(terms, lit(intercept), lambda total, term: total + term)

    # A model of two classes has coefficients only for the second.
    margins = [lit(0.0)] * (model.numClasses - len(weights))
    margins += map(margin_of, weights, intercepts)
    # A class that is all there was to learn from has an infinite margin.
    return array(*(exp(least(margin, lit(_MAX_MARGIN))) for margin in margins))
