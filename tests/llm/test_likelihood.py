"""Tests that compare lattice likelihoods with brute-force enumeration, and baseline scores with SQL."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchflow.llm import queries
from pitchflow.llm.cross_checks import BASE_SCORES_SQL
from pitchflow.llm.likelihood import (
    count_words,
    fit_piece_probabilities,
    score_documents,
    compute_word_log_likelihoods,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.segmentations import (
    TOY_VOCABULARY,
    enumerate_segmentations,
    make_toy_words,
)
from tests.support import assert_same_rows, connect_duckdb, collect_records, values


def brute_force_log_likelihood(word, vocabulary):
    paths = enumerate_segmentations(f" {word}", vocabulary)
    return math.log10(
        sum(math.exp(vocabulary.log_probabilities[path].sum()) for path in paths)
    )


def test_forward_recursion_sums_over_all_segmentations(vocabulary):
    for vocab, words in (
        (TOY_VOCABULARY, make_toy_words()),
        (vocabulary, ["the", "über", "a"]),
    ):
        expected = [brute_force_log_likelihood(word, vocab) for word in words]
        assert compute_word_log_likelihoods(
            pa.array(words), vocab
        ).tolist() == pytest.approx(expected)


def test_piece_and_byte_probabilities_sum_to_one(vocabulary):
    for log_probs in (vocabulary.log_probabilities, TOY_VOCABULARY.log_probabilities):
        assert np.exp(log_probs).sum() + 256 * np.exp(log_probs.min()) == pytest.approx(
            1
        )


def test_unknown_characters_use_byte_fallback():
    baseline, one_byte, four_bytes = compute_word_log_likelihoods(
        pa.array(["a", "a\x7f", "a🙂"]), TOY_VOCABULARY
    )
    assert one_byte - baseline == pytest.approx(
        TOY_VOCABULARY.log_probabilities.min() / math.log(10)
    )
    assert four_bytes - baseline == pytest.approx(4 * (one_byte - baseline))


def test_words_score_higher_than_reversed_words(vocabulary):
    words = "football players running through midfield".split()
    forward, backward = (
        compute_word_log_likelihoods(
            pa.array([word[::step] for word in words]), vocabulary
        )
        for step in (1, -1)
    )
    assert (forward > backward).all()


def test_sample_baseline_scores_match_sql(spark, sample_dir, sample_docs):
    doc_ids = [doc["doc_id"] for doc in sample_docs]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
            ],
        }
    )
    expected = (
        connect_duckdb(sample_dir)
        .register("folds", folds)
        .sql(BASE_SCORES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(
        queries.document_likelihoods(spark, sample_dir).drop("score"), expected
    )


@pytest.mark.parametrize("common_words", [0, 200])
def test_scores_edge_case_rows_regardless_of_broadcast_size(
    spark, vocabulary, common_words
):
    training_texts = [*EDGE_CASE_TEXTS, generate_text(2_000, 1), "one"]
    texts = [*training_texts, generate_text(100_000, 2), "Never SEEN"]
    counts = count_words(make_documents_df(spark, enumerate(training_texts)))
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    ).selectExpr("*", "text AS copy")
    scored = collect_records(score_documents(docs, counts, vocabulary, common_words))

    token_counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(ascii_lower(text)), " end"]
    )
    eos_prob = (len(training_texts) + 1) / (token_counts.total() + 2)
    n_words = token_counts.total() - len(training_texts)
    assert Counter(row["copy"] for row in scored) == Counter(texts)
    for row in scored:
        words = split_words(ascii_lower(row["copy"]))
        frequencies = np.array([token_counts[token] for token in [*words, " end"]])
        subword_log_probs = compute_word_log_likelihoods(
            pa.array(words, pa.string()), vocabulary
        ) * math.log(10)
        log_discounted_counts = [
            math.log(token_counts[word] - 0.75) if token_counts[word] else -math.inf
            for word in words
        ]
        word_log_probs = np.logaddexp(
            log_discounted_counts,
            subword_log_probs + math.log(0.75 * (len(token_counts) - 1)),
        ) - math.log(n_words)
        total_word_score = word_log_probs.sum() / math.log(10)
        assert (row["n_tokens"], row["n_known"], row["rare"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
            "extra",
        )
        assert row["base_score"] == pytest.approx(
            np.log10(
                (frequencies + 1) / (token_counts.total() + len(token_counts) + 1)
            ).sum()
        )
        assert row["score"] == pytest.approx(
            total_word_score
            + len(words) * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        )


def test_held_out_scores_are_near_baseline_despite_subword_backoff(spark, sample_dir):
    held_out = queries.document_likelihoods(spark, sample_dir).filter("held_out")
    scores, base_scores = np.array(values(held_out, "score", "base_score")).T
    assert np.isfinite(scores).all() and scores.sum() > 1.2 * base_scores.sum()


def test_em_step_counts_pieces_over_all_segmentations(spark):
    words = sorted(set(make_toy_words()))
    piece_probs = np.exp(TOY_VOCABULARY.log_probabilities)
    expected = 1_000 * piece_probs
    for word in filter(None, words):
        for path in enumerate_segmentations(f" {word}", TOY_VOCABULARY):
            np.add.at(
                expected,
                path,
                piece_probs[path].prod()
                / 10 ** brute_force_log_likelihood(word, TOY_VOCABULARY),
            )
    counts = count_words(make_documents_df(spark, enumerate(words * 2)))
    assert np.exp(
        fit_piece_probabilities(counts, TOY_VOCABULARY, steps=1).scores
    ) == pytest.approx(expected)


def test_empty_tables(spark):
    counts = count_words(make_documents_df(spark, []))
    assert (
        score_documents(make_documents_df(spark, []), counts, TOY_VOCABULARY).collect()
        == []
    )
    scored = score_documents(
        make_documents_df(spark, [(1, "a b")]), counts, TOY_VOCABULARY
    )
    assert values(scored, "n_tokens", "n_known", "train_tokens", "base_score") == [
        (3, 0, 0, 0.0)
    ]
