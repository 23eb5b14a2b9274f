"""Tests for the document quality rules."""

import base64
import random

import pyarrow.parquet as pq
import zstandard

import corpus_pipeline
from pitchflow.llm import quality, queries
from pitchflow.llm.cross_checks import QUALITY_COUNTS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, collect_records, values


def test_counts_match_sql_and_high_quality_documents_are_retained(spark, sample_dir):
    assessed = queries.document_quality(spark, sample_dir).toArrow()
    expected = connect_duckdb(sample_dir).sql(QUALITY_COUNTS_SQL).to_arrow_table()
    assert_same_rows(assessed.select(expected.column_names), expected)
    labelled = assessed.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    assert all(
        row["kept"] for row in labelled if row["quality"] and not row["base_failed"]
    )


def test_rejects_most_low_quality_documents_that_pass_base_rules(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assessed = (
        queries.document_quality(spark, data_dir).filter("NOT base_failed").toArrow()
    )
    labelled = assessed.join(
        pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pylist()
    low_quality_rejected, high_quality_rejected = (
        [not row["kept"] for row in labelled if row["quality"] == label]
        for label in (0, 1)
    )
    assert sum(low_quality_rejected) > 0.6 * len(low_quality_rejected)
    assert sum(high_quality_rejected) < 0.002 * len(high_quality_rejected)
    filtered_docs = corpus_pipeline.filter_by_quality(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    assert {doc_id for (doc_id,) in values(filtered_docs, "doc_id")} == set(
        assessed.filter(assessed["kept"])["doc_id"].to_pylist()
    )


def test_fitted_bands_are_robust_to_duplicates_and_within_default_bounds(spark):
    # Synthetic low-quality text: padded words, whose duplicates and near-duplicates outnumber the clean texts.
    padded_text = " ".join(f"{word}##" for word in generate_text(220, 0).split())
    clean_texts = [generate_text(250 + seed % 100, seed) for seed in range(150)] + [
        generate_text(60, 1),
        generate_text(9_000, 2),
    ]
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *clean_texts,
                *[padded_text] * 300,
                *(f"{padded_text} {number}" for number in range(300)),
            ]
        ),
    )
    assert quality.apply_quality_filter(docs).count() == docs.count()
    rules = quality.fit_bands(with_conflicting_columns(docs))
    assert {
        text for (text,) in values(quality.apply_quality_filter(docs, rules), "text")
    } == set(clean_texts)
    for length, lower, upper in rules.bands:
        default_lower, default_upper = quality.DEFAULT_RULES.band(length)
        assert default_lower <= lower < upper == default_upper
    assert (
        quality.fit_bands(
            make_documents_df(
                spark, enumerate([*clean_texts[:5] * 50, *EDGE_CASE_TEXTS])
            )
        )
        == quality.DEFAULT_RULES
    )


def test_edge_case_counts_match_sql(spark, tmp_path):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "a b c a b c a b", "a a a a"])
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = connect_duckdb(tmp_path).sql(QUALITY_COUNTS_SQL).to_arrow_table()
    assert_same_rows(
        quality.assess_quality(with_conflicting_columns(docs)).select(
            expected.column_names
        ),
        expected,
    )


def test_each_rule_reports_its_rejection_reason(spark):
    # Synthetic low-quality text: base64 noise, and numbered boilerplate with few repeated word trigrams.
    noise = base64.encodebytes(random.Random(0).randbytes(9_000)).decode()
    boilerplate = " ".join(
        f"click-here-to-subscribe-to-our-newsletter-{number}" for number in range(200)
    )
    text_by_reason = {
        None: generate_text(400, 1),
        "too_short": generate_text(49, 2),
        "repeated_words": " ".join([generate_text(30, 3)] * 2),
        "repetitive": boilerplate,
        "incompressible": noise,
        "repetitive_chunks": f"{boilerplate} {noise[:5_000]} {generate_text(300, 4)}",
        "incompressible_chunks": f"{noise} {generate_text(1_800, 5)}",
    }
    assessed = collect_records(
        quality.assess_quality(
            make_documents_df(spark, enumerate(text_by_reason.values()))
        )
    )
    assert {row["rejection"]: row["text"] for row in assessed} == text_by_reason
    for row in assessed:
        assert row["kept"] == (row["rejection"] is None)
        assert row["compression_ratio"] == len(
            zstandard.compress(row["text"].encode(), 3)
        ) / len(row["text"])


def test_compression_ratio_bounds_depend_on_length():
    lower, upper = quality.DEFAULT_RULES.band([0, 1_024, 2_048, 4_096, 10**9])
    assert lower.round(2).tolist() == [0.45, 0.32, 0.29, 0.26, 0.16]
    assert upper.round(2).tolist() == [1.3, 0.76, 0.73, 0.7, 0.64]


def test_filter_keeps_rows_unchanged(spark):
    clean_text = generate_text(50, 6)
    long_text = generate_text(
        700_000, 7, "ta ne ro mi sul ka ven do pri lu esh ob gu fy wax ze ih"
    )
    rows = [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (2, long_text),
        *((3, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_docs = quality.apply_quality_filter(docs)
    assert filtered_docs.columns == docs.columns
    assert values(filtered_docs, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
        (2, "extra"),
    ]
    assert quality.apply_quality_filter(docs.limit(0)).count() == 0
