"""Test recompression and substring deduplication against brute-force references."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitchflow.llm import queries, recompression, substrings
from pitchflow.llm.cross_checks import REPEATED_PASSAGES_SQL
from pitchflow.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, connect_duckdb, collect_records, values


def reference_deduplicate_substrings(texts, window):
    texts = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(texts, ngrams_by_doc, strict=True):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


def generate_repetitive_words(rng, min_length, alphabet_size):
    """Generate random word IDs with runs, periodic sequences and copies of earlier passages."""
    words = []
    while len(words) < min_length:
        start = rng.randrange(len(words) + 1)
        random_words = rng.choices(range(alphabet_size), k=rng.randint(1, 40))
        periodic_words = random_words[: rng.randint(1, 4)] * rng.randint(2, 40)
        words += rng.choice(
            [random_words, random_words, periodic_words, words[start : start + 60]]
        )
    return words


@pytest.mark.parametrize("window", [1, 2, 7, 35, 64])
@pytest.mark.parametrize("alphabet", [2, 5, 1_000])
def test_identical_windows_share_anchor_and_offset(window, alphabet):
    words = generate_repetitive_words(random.Random(window), 70_000, alphabet)
    hashes = np.random.default_rng(alphabet).integers(0, 2**64, alphabet, np.uint64)
    anchor_ids, starts = recompression.find_anchors(hashes[words], window)
    anchor_by_window = {}
    for i, anchor in enumerate(
        zip(
            anchor_ids.tolist(), (starts - np.arange(len(starts))).tolist(), strict=True
        )
    ):
        assert 0 <= anchor[1] < window
        assert (
            anchor_by_window.setdefault(tuple(words[i : i + window]), anchor) == anchor
        )


def test_anchors_are_sparse():
    _, starts = recompression.find_anchors(
        np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64), 35
    )
    assert len(set(starts)) < 5_000


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("window", [6, 35])
def test_repetitive_and_edge_case_rows_match_brute_force(spark, window):
    rng = random.Random(window)
    words = [f"w{word_id}" for word_id in generate_repetitive_words(rng, 12_000, 6)]
    boundaries = sorted(rng.sample(range(len(words)), 80))
    texts = [
        *(
            " ".join(words[start:end])
            for start, end in zip(boundaries, boundaries[1:], strict=False)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, generate_text(50, 1)),
        (None, generate_text(50, 2)),
        (None, f"{generate_text(80_000, 3)} {texts[5]}"),
    ]
    rows += [(500, generate_text(40, 4))] * 2
    cleaned_rows = collect_records(
        remove_repeated_passages(
            with_conflicting_columns(make_documents_df(spark, rows)), window
        )
    )
    expected_words = reference_deduplicate_substrings(
        [text for _, text in rows], window
    )
    expected = [
        (doc_id, len(split_words(text)), remaining_words)
        for (doc_id, text), remaining_words in zip(rows, expected_words, strict=True)
    ]
    actual = [
        (row["doc_id"], row["n_words"], split_words(row["text"]))
        for row in cleaned_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    for row in cleaned_rows:
        assert row["n_removed"] == sum(span["length"] for span in row["removed_spans"])
        assert row["n_removed"] == row["n_words"] - len(split_words(row["text"]))
        assert row["_key"] == row["dotted.name"] == "extra"


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = make_documents_df(
        spark, enumerate([" keep\n\na  b\tc\nthis ", "a b c", " a b\n", None])
    )
    assert values(
        remove_repeated_passages(docs_df, 3).selectExpr(
            "doc_id", "text", "removed_spans.start"
        )
    ) == [
        (0, " keep\n\nthis ", [1]),
        (1, "", [0]),
        (2, " a b\n", []),
        (3, None, []),
    ]


def test_text_shuffle_is_reused(spark, capsys):
    passage = generate_text(60, 1)
    cleaned_df = remove_repeated_passages(
        make_documents_df(
            spark,
            [
                (doc_id, f"{generate_text(50, doc_id)} {passage}")
                for doc_id in range(2, 8)
            ],
        )
    )
    assert all(row.n_removed >= 60 for row in cleaned_df.collect())
    cleaned_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert any(
        "ReusedExchange" in line and "text#" in line for line in final_plan.splitlines()
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_anchor_extraction_uses_bounded_memory_on_large_batch():
    batch = pa.record_batch({"text": [generate_text(1_000, 1)] * 1_000})
    tracemalloc.start()
    try:
        n_anchors = sum(
            map(len, substrings._emit_anchors(substrings.WINDOW_WORDS, [batch]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_anchors >= 1_000 and peak_bytes < 40 * 1024 * 1024
