"""Solve many independent linear systems of the form x = b + Ax, as found in Markov chains and PageRank.

A system is a set of terms with non-negative weights. The row (`unknown`, `depends_on`, `weight`) adds
`weight` times the value of `depends_on` to `unknown`; a null `depends_on` makes `weight` a constant term.
Unknowns with no terms are 0. The result is each system's least non-negative solution, as rows
of the system's key, `unknown` and `value`.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, when, zeroifnull

from pitchflow.session import materialize

MAX_UNKNOWNS_PER_TASK = 1_000

_TOLERANCE = 1e-12
_STEPS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 500


def solve_systems(
    terms: DataFrame, key: str, max_unknowns: int = MAX_UNKNOWNS_PER_TASK
) -> DataFrame:
    """Solve systems with up to `max_unknowns` unknowns directly, and larger ones by distributed iteration."""
    large_systems = (
        terms.groupBy(key)
        .agg(count_distinct("unknown").alias("size"))
        .where(col("size") > max_unknowns)
    )
    if large_systems.isEmpty():
        return solve_small_systems(terms, key)
    direct_solutions = solve_small_systems(
        terms.join(large_systems, key, "left_anti"), key
    )
    return direct_solutions.unionByName(
        _solve_iteratively(
            materialize(terms.join(large_systems, key, "left_semi")), key
        )
    )


def solve_small_systems(terms: DataFrame, key: str) -> DataFrame:
    """Solve each system in a single task. The caller must ensure that every system is small enough."""

    # Nested so that it is serialized by value and executors do not need this package installed.
    def solve_system(system: pd.DataFrame) -> pd.DataFrame:
        row_idx, unknowns = pd.factorize(system["unknown"], sort=True)
        col_idx = unknowns.get_indexer(system["depends_on"])
        weights = system["weight"].to_numpy()
        constants = np.bincount(
            row_idx, weights * system["depends_on"].isna().to_numpy()
        )
        matrix = np.zeros((len(unknowns), len(unknowns)))
        np.add.at(
            matrix,
            (row_idx[col_idx >= 0], col_idx[col_idx >= 0]),
            weights[col_idx >= 0],
        )

        # Unknowns unreachable from a positive constant are exactly 0; including them could make the matrix singular.
        nonzero = constants > 0
        while (expanded := nonzero | (matrix @ nonzero > 0)).sum() > nonzero.sum():
            nonzero = expanded
        values = np.zeros(len(unknowns))
        values[nonzero] = np.linalg.solve(
            np.eye(nonzero.sum()) - matrix[np.ix_(nonzero, nonzero)], constants[nonzero]
        )
        return pd.DataFrame(
            {key: system[key].iloc[0], "unknown": unknowns, "value": values}
        )

    schema = terms.select(key, "unknown", col("weight").alias("value")).schema
    return terms.groupBy(key).applyInPandas(solve_system, schema)


def _solve_iteratively(terms: DataFrame, key: str) -> DataFrame:
    """Run fixed-point iteration, starting from the constant terms, until the solution converges."""

    def update_values(values: DataFrame) -> DataFrame:
        joined = terms.join(
            values.withColumnRenamed("unknown", "depends_on"),
            [key, "depends_on"],
            "left",
        )
        factor = when(isnull("depends_on"), 1.0).otherwise(zeroifnull("value"))
        return joined.groupBy(key, "unknown").agg(
            F.sum(col("weight") * factor).alias("value")
        )

    values = (
        terms.where("depends_on IS NULL")
        .groupBy(key, "unknown")
        .agg(F.sum("weight").alias("value"))
    )
    for _ in range(_MAX_CHECKPOINTS):
        prev_values = values.withColumnRenamed("value", "before")
        for _ in range(_STEPS_PER_CHECKPOINT):
            values = update_values(values)
        values = materialize(values)
        exceeds_tolerance = col("value") - zeroifnull("before") > _TOLERANCE * col(
            "value"
        )
        if (
            values.join(prev_values, [key, "unknown"], "left")
            .where(exceeds_tolerance)
            .isEmpty()
        ):
            return values
    raise ArithmeticError(
        f"the solution still grows after {_MAX_CHECKPOINTS * _STEPS_PER_CHECKPOINT} steps"
    )
