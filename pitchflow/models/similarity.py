"""Approximate nearest-neighbour search for possessions with similar zone profiles, without comparing all pairs.

A possession's profile is a unit vector of its time in each zone. Profiles are indexed in a hierarchical
grid whose resolution doubles at each level, and every cell stores a few representatives. The
branch-and-bound search only expands cells that could improve on its current worst neighbour by more than
the tolerance. The finest cells are narrower than the tolerance, so their representatives approximate all
their members. Every reported similarity is therefore within the tolerance of the optimum for its rank,
and duplicate profiles do not increase the cost of a search.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    get,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pitchflow.config import DEFAULT, Config
from pitchflow.functions.geometry import ZONES
from pitchflow.operators.gold import POSSESSION_KEY
from pitchflow.operators.lookups import lookup_by_key
from pitchflow.operators.ranking import top_k
from pitchflow.session import materialize

TOLERANCE = 0.05

_AXES = range(len(ZONES))
_NUM_LEVELS = math.ceil(math.log2(math.sqrt(len(ZONES)) / TOLERANCE))
_INITIAL_SEARCH_LEVELS = (3, 2, 1)
_BYTES_PER_PROFILE = 160


def build_zone_profiles(stages: DataFrame, min_stages: int = 3) -> DataFrame:
    """Build a unit vector of frame counts per zone for each possession with at least `min_stages` stages."""
    zone_frames_sql = ", ".join(
        f"double(sum(if(possession_zone = '{zone}', num_frames, 0)))" for zone in ZONES
    )
    return (
        stages.groupBy(*POSSESSION_KEY)
        .agg(
            count("*").alias("n_stages"),
            expr(f"array({zone_frames_sql})").alias("frames"),
        )
        .filter(col("n_stages") >= min_stages)
        .selectExpr(
            *POSSESSION_KEY,
            f"transform(frames, n -> n / sqrt({_dot_product_sql('frames', 'frames')})) AS profile",
        )
    )


def similar_possessions(
    profiles: DataFrame, k: int = 3, config: Config = DEFAULT
) -> DataFrame:
    """For each row of `build_zone_profiles`, find the top `k` possessions in other matches by cosine similarity."""
    profiles = materialize(profiles)
    index = materialize(_build_grid_index(profiles, k))
    level_bytes = defaultdict(int, index.groupBy("level").agg(F.sum("bytes")).collect())
    initial_results = _search_own_cells(profiles, index, level_bytes, k, config)
    needs_expansion = _should_expand(lit(1.0), k)
    queries = initial_results.filter(needs_expansion).withColumn(
        "frontier", array(_cell_id("0"))
    )
    for level in range(1, _NUM_LEVELS + 1):
        queries = _expand_frontier(
            queries, index.filter(col("level") == level), level_bytes[level], k, config
        )

    return (
        initial_results.filter(~needs_expansion)
        .unionByName(queries.drop("frontier"))
        .select(*POSSESSION_KEY, posexplode("best").alias("index", "other"))
        .selectExpr(
            *POSSESSION_KEY,
            "index + 1 AS place",
            *(f"other.{key} AS other_{key}" for key in POSSESSION_KEY),
            "least(other.similarity, 1D) AS similarity",
        )
    )


def _build_grid_index(profiles: DataFrame, k: int) -> DataFrame:
    """Sample up to 2k profiles per non-empty cell, at most k per match, so k remain if one match is excluded."""
    with_cells = profiles.withColumn(
        "level", explode(sequence(lit(1), lit(_NUM_LEVELS)))
    ).withColumns({"cell": _cell_id("level"), "parent": _cell_id("level - 1")})
    cell_keys = ["level", "cell"]
    hash_order = [xxhash64("level", *POSSESSION_KEY), *POSSESSION_KEY]
    sampled = top_k(
        top_k(with_cells, hash_order, k, per=[*cell_keys, "match_id"]).drop("place"),
        hash_order,
        2 * k,
        per=cell_keys,
    )
    corner_sql = ", ".join(
        _cell_coordinate_sql(f"profile[{axis}]", "level") for axis in _AXES
    )
    return sampled.groupBy(*cell_keys, "parent").agg(
        collect_list(struct(*profiles.columns)).alias("representatives"),
        first(expr(f"array({corner_sql})")).alias("corner"),
        F.sum(
            octet_length("match_id") + octet_length("game_section") + _BYTES_PER_PROFILE
        ).alias("bytes"),
    )


def _search_own_cells(
    profiles: DataFrame,
    index: DataFrame,
    level_bytes: dict[int, int],
    k: int,
    config: Config,
) -> DataFrame:
    """Initialise `best` from the cells that contain each query. In dense regions, no further search is needed."""
    queries = profiles.withColumn("best", array())
    for level in _INITIAL_SEARCH_LEVELS:
        cells = index.filter(col("level") == level).select("cell", "representatives")
        with_cells = queries.withColumn("cell", _cell_id(str(level)))
        joined = lookup_by_key(with_cells, cells, ["cell"], level_bytes[level], config)
        queries = joined.select(
            *profiles.columns,
            _top_k_candidates(concat("best", _score_candidates()), k).alias("best"),
        )
    return materialize(queries)


def _expand_frontier(
    queries: DataFrame, cells: DataFrame, cell_bytes: int, k: int, config: Config
) -> DataFrame:
    """Expand each query's `frontier` by one level, update `best` and prune cells by their upper bound."""
    is_expandable = _should_expand(col("ceiling"), k) & isnotnull("cell")
    expanded = (
        lookup_by_key(
            queries.withColumn("parent", explode_outer("frontier")),
            cells,
            ["parent"],
            cell_bytes,
            config,
        )
        .withColumn("ceiling", _similarity_upper_bound())
        .withColumn(
            "offer",
            when(
                is_expandable,
                struct("cell", "ceiling", _score_candidates().alias("candidates")),
            ),
        )
        .groupBy(*POSSESSION_KEY)
        .agg(
            *(first(name).alias(name) for name in ("profile", "best")),
            collect_list("offer").alias("offers"),
        )
    )
    updated = expanded.withColumn(
        "best", _top_k_candidates(concat("best", flatten("offers.candidates")), k)
    )
    frontier = F.filter("offers", lambda child: _should_expand(child["ceiling"], k))[
        "cell"
    ]
    return updated.withColumn("frontier", frontier).drop("offers")


def _cell_coordinate_sql(value: str, level: str) -> str:
    return f"least(floor({value} * shiftleft(1, {level})), shiftleft(1, {level}) - 1)"


def _cell_id(level: str) -> Column:
    """Return the grid cell of `profile` at `level`, with its coordinates bit-packed into one integer."""
    return expr(
        " + ".join(
            f"shiftleft({_cell_coordinate_sql(f'profile[{i}]', level)}, {i * _NUM_LEVELS})"
            for i in _AXES
        )
    )


def _similarity_upper_bound() -> Column:
    """Return an upper bound on the similarity to any profile in the row's cell, from the bounding-box distance."""
    axis_distances = (
        f"greatest(abs(profile[{i}] * shiftleft(1, level) - corner[{i}] - 0.5D) - 0.5D, 0D)"
        for i in _AXES
    )
    squared_distance = " + ".join(f"pow({distance}, 2)" for distance in axis_distances)
    return expr(f"1 - ({squared_distance}) / shiftleft(2, 2 * level)")


def _score_candidates() -> Column:
    """Compute the similarity to each of the cell's representatives from other matches."""
    candidates = "filter(coalesce(representatives, array()), other -> other.match_id != match_id)"
    keys = ", ".join(f"other.{key} AS {key}" for key in POSSESSION_KEY)
    return expr(
        f"transform({candidates}, other -> struct({_dot_product_sql('profile', 'other.profile')} AS similarity, {keys}))"
    )


def _top_k_candidates(candidates: Column, k: int) -> Column:
    """Return the top `k` distinct candidates. Each occurs at most twice: in earlier results and in its cell."""
    return F.slice(
        array_distinct(F.slice(sort_array(candidates, asc=False), 1, 2 * k)), 1, k
    )


def _should_expand(upper_bound: Column, k: int) -> Column:
    return coalesce(
        upper_bound > get("best", k - 1)["similarity"] + TOLERANCE, lit(True)
    )


def _dot_product_sql(left: str, right: str) -> str:
    return " + ".join(f"{left}[{axis}] * {right}[{axis}]" for axis in _AXES)
