"""Approximate nearest neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its most promising buckets. Both sides are
cogrouped by bucket, the candidates are reranked by exact distance, and the per-bucket results are merged.

Input rows have `vec_id` and `embedding` columns. A row is ignored if its id is null, or if its vector is null,
is all zeros, has a null or non-finite component, or does not have the most common dimension in the corpus.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, inf, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import Window

from pitchflow.llm.arrays import to_list_array, concat_ranges
from pitchflow.llm.cross_polytope import CrossPolytopeHash
from pitchflow.llm.tasks import map_batches, with_computed_columns
from pitchflow.operators.lookups import lookup_by_key, estimate_size_bytes
from pitchflow.operators.ranking import top_k
from pitchflow.session import materialize

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_MIN_BITS = 4
_BATCH_ELEMENTS = 1 << 20
_RADIUS_MARGIN = 1.02
_EXPANSION_FACTOR = 4


@dataclass(frozen=True)
class SearchSettings:
    """Index layout and tuning parameters.

    Attributes:
        tables: Number of hash tables. The corpus is shuffled once per table.
        bucket_rows: Mean rows per bucket; the number of buckets grows with the corpus.
        target_recall: Recall to reach on the tuning sample. Determines how many buckets each query probes.
        tuning_queries: Size of the tuning sample, whose exact neighbours are computed by brute force.
        cell_rows: A bucket with more vectors or queries than this is split into cells of about this many of each.
        seed: Random seed for the rotations.
    """

    tables: int = 10
    bucket_rows: int = 256
    target_recall: float = 0.97
    tuning_queries: int = 256
    cell_rows: int = 2_048
    seed: int = 0


@dataclass(frozen=True)
class TuningResult:
    """The hash functions and probes per table, with the sample's recall and largest ground-truth distance."""

    hashing: CrossPolytopeHash
    probes: int
    recall: float
    radius: float


DEFAULT_SEARCH_SETTINGS = SearchSettings()


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = DEFAULT_SEARCH_SETTINGS,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    `rank` starts at 1 and `score` is the distance. A query never matches its own id, and gets fewer than `k`
    results only if the corpus is too small. Ties go to the smaller id. Rows with the same id are deduplicated,
    keeping the minimum distance. The result is empty if there are no valid queries or vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus, queries = _prepare_search_inputs(corpus, queries, k)
    sample = (
        queries.orderBy(xxhash64("vec_id")).limit(settings.tuning_queries).toArrow()
    )
    if not len(sample):
        return _top_k_per_query(
            corpus.sparkSession.createDataFrame([], _PAIR_SCHEMA), k
        )
    tuning = _tune_index(corpus, sample, k, settings)
    log.info(
        "%d probes per table reach a recall of %.3f on the tuning sample",
        tuning.probes,
        tuning.recall,
    )

    index = _assign_buckets(corpus, tuning.hashing, probes=1)
    # The first pass only shuffles candidates within roughly the sample's neighbour radius. Queries with
    # fewer than k results are retried with no radius limit and progressively more probes.
    probes = tuning.probes
    radius = tuning.radius * _RADIUS_MARGIN
    results = None
    while True:
        pairs = _search_buckets(
            index,
            _assign_buckets(queries, tuning.hashing, probes),
            k,
            radius,
            settings.cell_rows,
        )
        results = materialize(
            _top_k_per_query(
                pairs if results is None else pairs.unionByName(results.drop("rank")), k
            )
        )
        completed_ids = results.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id"
        )
        queries = queries.join(completed_ids.hint("merge"), "vec_id", "left_anti")
        if (radius == inf and probes >= 1 << tuning.hashing.bits) or queries.isEmpty():
            return results
        probes = min(probes * _EXPANSION_FACTOR, 1 << tuning.hashing.bits)
        radius = inf


def measure_recall(
    results: DataFrame,
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    sample_size: int = 1_000,
) -> float:
    """Return the recall@k of `results` against a brute-force search for at most `sample_size` queries."""
    corpus, queries = _prepare_search_inputs(corpus, queries, k)
    sample = queries.orderBy(desc(xxhash64("vec_id"))).limit(sample_size).toArrow()
    if not len(sample):
        return 1.0
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    comparison = _find_exact_neighbours(corpus, sample, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return comparison.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _prepare_search_inputs(
    corpus: DataFrame, queries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Drop invalid and duplicate rows from the corpus and the queries.

    Ties go to the smaller id, so the corpus only needs the `k + 1` smallest ids for each distinct vector.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    corpus, queries = (
        df.filter(is_valid).selectExpr("CAST(vec_id AS long)", "embedding")
        for df in (corpus, queries)
    )
    dim_counts = corpus.groupBy(size("embedding").alias("length")).count()
    dim, _ = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    corpus, queries = (
        df.filter(size("embedding") == dim).distinct() for df in (corpus, queries)
    )
    return (
        materialize(top_k(corpus, ["vec_id"], k + 1, per=["embedding"]).drop("place")),
        queries,
    )


def _tune_index(
    corpus: DataFrame, sample: pa.Table, k: int, settings: SearchSettings
) -> TuningResult:
    ground_truth = corpus.join(
        broadcast(_find_exact_neighbours(corpus, sample, k)), "vec_id"
    )
    ground_truth = (
        ground_truth.groupBy("query_id", "rank", "score")
        .agg(F.min("embedding").alias("embedding"))
        .toArrow()
    )
    ground_truth = ground_truth.sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    bits = max(_MIN_BITS, ceil(log2(corpus.count() / settings.bucket_rows)))
    if not len(ground_truth):
        return TuningResult(
            CrossPolytopeHash.draw(
                _to_embedding_matrix(sample), settings.tables, bits, settings.seed
            ),
            1,
            1.0,
            inf,
        )

    lsh = CrossPolytopeHash.draw(
        _to_embedding_matrix(ground_truth), settings.tables, bits, settings.seed
    )
    neighbour_buckets = lsh.buckets(_to_embedding_matrix(ground_truth))[:, :, 0]
    query_masks = [
        ground_truth["query_id"].to_numpy() == query_id
        for query_id in sample["vec_id"].to_numpy()
    ]
    probes = 1
    while True:
        is_hit = np.zeros(len(ground_truth), bool)
        for mask, probed_buckets in zip(
            query_masks,
            _compute_bucket_ids(lsh, probes, _to_embedding_matrix(sample)),
            strict=True,
        ):
            is_hit[mask] |= np.isin(neighbour_buckets[mask], probed_buckets).any(axis=1)
        if is_hit.mean() >= settings.target_recall or probes >= 1 << bits:
            return TuningResult(
                lsh,
                probes,
                float(is_hit.mean()),
                float(ground_truth["score"].to_numpy().max()),
            )
        probes = min(ceil(probes * 1.3), 1 << bits)


def _find_exact_neighbours(corpus: DataFrame, sample: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours of a bounded sample of queries, using a single scan of the corpus."""
    broadcast_sample = corpus.sparkSession.sparkContext.broadcast(sample)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(
                k, inf, broadcast_sample.value, pa.table(batch)
            ).to_batches()

    return _top_k_per_query(map_batches(corpus, search_batches, _PAIR_SCHEMA), k)


def _assign_buckets(
    vectors: DataFrame, lsh: CrossPolytopeHash, probes: int
) -> DataFrame:
    """Return one row per vector and probed `bucket`. Each vector is hashed only once."""
    broadcast_lsh = vectors.sparkSession.sparkContext.broadcast(lsh)

    def hash_embeddings(embeddings: pa.ListArray) -> dict[str, pa.Array]:
        buckets = _compute_bucket_ids(
            broadcast_lsh.value,
            probes,
            _to_embedding_matrix(pa.table({"embedding": embeddings})),
        )
        return {
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
            )
        }

    hashed = materialize(
        with_computed_columns(
            vectors, hash_embeddings, "buckets array<long>", "embedding"
        )
    )
    return hashed.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _compute_bucket_ids(
    lsh: CrossPolytopeHash, probes: int, vectors: np.ndarray
) -> np.ndarray:
    blocks = [
        lsh.buckets(vectors[block], probes)
        for block in _iter_row_slices(len(vectors), 4 * vectors.shape[1] * probes)
    ]
    return np.concatenate(blocks).reshape(len(vectors), -1)


def _search_buckets(
    index: DataFrame, query_probes: DataFrame, k: int, radius: float, cell_rows: int
) -> DataFrame:
    """Return each query's `k` nearest neighbours in every bucket it probes.

    A skewed bucket is salted into a grid. Its vectors are hashed to rows and its queries to columns, and each
    side is replicated along the other axis, so every query-vector pair is compared in exactly one cell.
    """
    bucket_entries = index.selectExpr("bucket", "true AS indexed").union(
        query_probes.selectExpr("bucket", "false")
    )
    n_rows, n_columns = (
        F.ceil(count_if(col("indexed") == is_indexed) / cell_rows)
        for is_indexed in (True, False)
    )
    grids = bucket_entries.groupBy("bucket").agg(
        n_rows.alias("n_row"), n_columns.alias("n_column")
    )
    grids = materialize(grids.filter("n_row > 1 OR n_column > 1"))
    size_bytes = estimate_size_bytes(grids)

    def assign_cells(
        df: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        # Re-alias the columns to avoid self-join ambiguity when the queries come from the corpus.
        return lookup_by_key(df, grids, ["bucket"], size_bytes).selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64(vec_id, embedding), greatest(n_{salted_axis}, 1)) AS {salted_axis}",
            f"explode(sequence(0, greatest(n_{replicated_axis}, 1) - 1)) AS {replicated_axis}",
        )

    cell_keys = ["bucket", "row", "column"]
    query_groups = assign_cells(query_probes, "column", "row").groupBy(cell_keys)
    index_groups = assign_cells(index, "row", "column").groupBy(cell_keys)
    return query_groups.cogroup(index_groups).applyInArrow(
        lambda queries, vectors: _rerank(k, radius, queries, vectors), _PAIR_SCHEMA
    )


def _rerank(k: int, radius: float, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return each query's `k` nearest vector ids within `radius`, ranked by exact distance."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    results = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    if len(query_ids) and len(vec_ids):
        query_matrix = _to_embedding_matrix(queries)
        corpus_matrix = _to_embedding_matrix(vectors)
        n_candidates = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
        for block in _iter_row_slices(len(query_matrix), len(vec_ids)):
            rows, columns = _select_candidate_pairs(
                query_matrix[block],
                corpus_matrix,
                query_ids[block, None] != vec_ids,
                n_candidates,
                radius,
            )
            rows, scores = rows + block.start, np.empty(len(rows))
            for pair_slice in _iter_row_slices(len(rows), query_matrix.shape[1]):
                scores[pair_slice] = np.linalg.norm(
                    query_matrix[rows[pair_slice]] - corpus_matrix[columns[pair_slice]],
                    axis=1,
                )
            top_indices = np.lexsort((vec_ids[columns], scores, rows))[
                concat_ranges(0, np.bincount(rows)) < n_candidates
            ]
            results.append(
                (
                    query_ids[rows[top_indices]],
                    vec_ids[columns[top_indices]],
                    scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )


def _select_candidate_pairs(
    query_matrix: np.ndarray,
    corpus_matrix: np.ndarray,
    is_allowed: np.ndarray,
    n_candidates: int,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed pairs that may be among each query's nearest, using a matrix product with a rounding tolerance."""
    query_sq_norms = np.square(query_matrix).sum(axis=1, keepdims=True)
    corpus_sq_norms = np.square(corpus_matrix).sum(axis=1)
    approx_sq_distances = np.where(
        is_allowed,
        query_sq_norms + corpus_sq_norms - 2 * query_matrix @ corpus_matrix.T,
        inf,
    )
    threshold = np.minimum(
        np.partition(approx_sq_distances, n_candidates - 1, axis=1)[
            :, n_candidates - 1 : n_candidates
        ],
        radius**2,
    )
    return np.nonzero(
        is_allowed
        & (
            approx_sq_distances
            <= threshold + 1e-12 * (query_sq_norms + corpus_sq_norms.max())
        )
    )


def _iter_row_slices(n_rows: int, elements_per_row: int) -> Iterator[slice]:
    batch_size = max(1, _BATCH_ELEMENTS // elements_per_row)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return distinct_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
