"""Tests for cross-polytope LSH and for nearest neighbour search, compared with brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchflow.llm import queries
from pitchflow.llm.cross_polytope import CrossPolytopeHash, rotate
from pitchflow.llm.neighbours import (
    SearchSettings,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import values


def recall(neighbours, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k. A vector's id is its index in `vectors`."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        ranks, ids, scores = zip(
            *(row[1:] for row in neighbours if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids, strict=True)) == sorted(
            zip(scores, ids, strict=True)
        )
        hits += len(set(ids) & set(expected_ids))
    return hits / (k * len(query_ids))


def test_rotation_is_orthogonal_and_probes_reach_every_bucket():
    vectors = np.random.default_rng(0).normal(size=(5, 6))
    lsh = CrossPolytopeHash.draw(vectors, tables=2, bits=7, seed=0)
    rotation = rotate(np.eye(8, dtype=np.float32), lsh.signs[0, 0])
    assert rotation @ rotation.T == pytest.approx(np.eye(8), abs=1e-5)
    probed_buckets = lsh.buckets(vectors, probes=128)
    assert (np.sort(probed_buckets.reshape(5, -1)) == np.arange(256)).all()
    assert (probed_buckets[:, :, :1] == lsh.buckets(vectors)).all()


def test_recall_on_the_sample(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by("vec_id")
    neighbours = values(queries.embedding_neighbours(spark, str(data_root / "sf0.1")))
    assert (
        recall(
            neighbours,
            np.array(table["embedding"].to_pylist()),
            range(0, len(table), 100),
            10,
        )
        >= 0.9
    )


def test_recall_beyond_tuning_sample_with_skewed_buckets_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = 5 + rng.normal(size=(3_000, 20)) * rng.uniform(0.3, 3, (3_000, 1))
    vectors[:500] = vectors[0]
    vectors[500:1_000] = vectors[500] + rng.normal(scale=0.01, size=(500, 20))
    corpus = spark.createDataFrame(
        pa.table({"vec_id": range(3_000), "embedding": list(vectors)})
    )
    query_vectors = corpus.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(
        corpus,
        query_vectors,
        5,
        SearchSettings(bucket_rows=32, tuning_queries=50, cell_rows=100),
    )
    rows = values(neighbours)
    assert [row[2] for row in rows if row[0] == 0] == [1, 2, 3, 4, 5]
    assert (recall_at_k := recall(rows, vectors, range(0, 3_000, 20), 5)) >= 0.9
    assert measure_recall(neighbours, corpus, query_vectors, 5) == pytest.approx(
        recall_at_k
    )


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_k_exceeds_corpus_size(
    spark,
):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (2, [-1.0, 0.0]), (3, [1.0, 2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 10)]
    corpus = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    )
    neighbours = find_nearest_neighbours(
        corpus, corpus.filter("vec_id NOT IN (2, 3)"), k=10
    )
    assert values(neighbours) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    assert find_nearest_neighbours(corpus.limit(0), corpus).collect() == []
    assert find_nearest_neighbours(corpus, corpus.limit(0)).dtypes == neighbours.dtypes
