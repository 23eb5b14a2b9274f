"""Tests for document keys, skew-safe joins and the word cache."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from pitchflow.llm import rows
from pitchflow.llm.words import WordCache
from tests.support import assert_same_rows


def test_skew_safe_join_matches_hot_and_cold_keys(spark, monkeypatch):
    monkeypatch.setattr(rows, "HOT_KEYS", 2)
    facts = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 0 WHEN id < 290 THEN id % 40 END AS key"
    )
    lookup = (
        facts.filter("key < 30")
        .groupBy("key")
        .count()
        .selectExpr("key", "-key AS value", "count AS n_rows")
    )
    for how in ("left", "inner"):
        expected = facts.join(lookup, "key", how).select("id", "key", "value", "n_rows")
        assert_same_rows(rows.skew_safe_join(facts, lookup, ["key"], how), expected)


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "ROWS_PER_SALT", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(0, 240, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup = session.range(100).selectExpr("id AS key", "-id AS value")
    salted = rows.SaltedRows(facts, "key")
    for how in ("left", "inner"):
        assert_same_rows(salted.join(lookup, how), facts.join(lookup, "key", how))
    key_partitions = salted.join(lookup).select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2


def test_document_keys_do_not_collide_for_texts_sharing_an_id(spark):
    docs = spark.range(400_000).selectExpr("1L AS doc_id", "sha1(string(id)) AS text")
    n_hashes, n_keys = docs.agg(
        count_distinct(F.hash("text")), count_distinct(rows.document_key())
    ).first()
    assert n_hashes < n_keys == 400_000


def test_word_cache_returns_correct_results_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_length(words),
        max_bytes=24,
    )
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert cache(pa.array(words)).to_pylist() == [len(word) for word in words]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]
