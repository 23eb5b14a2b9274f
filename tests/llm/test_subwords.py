"""Test the suffix-array lattice and SentencePiece encoding and decoding."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pitchflow.llm import queries
from pitchflow.llm.lattice import build_suffix_array
from pitchflow.llm.subwords import Codec, decode_ids, encode_texts
from pitchflow.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.segmentations import (
    TOY_VOCABULARY,
    enumerate_segmentations,
    make_toy_words,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.mark.parametrize("alphabet", [2, 3_000])
def test_suffixes_are_sorted(alphabet):
    text = np.append(
        np.tile(np.random.default_rng(0).integers(0, alphabet, 1_500), 2), 0
    )
    padded = [*text, *[0] * 16]
    prefixes = [padded[start : start + 16] for start in build_suffix_array(text, 16)]
    assert prefixes == sorted(prefixes) and len(prefixes) == len(text)


def test_sample_encoding_matches_sentencepiece(spark, sample_dir, sample_docs, library):
    rows_by_doc_id = {
        row["doc_id"]: row
        for row in collect_records(queries.piece_encodings(spark, sample_dir))
    }
    assert len(rows_by_doc_id) == len(sample_docs)
    for doc in sample_docs:
        row = rows_by_doc_id[doc["doc_id"]]
        assert row["piece_ids"] == library.encode(doc["text"])
        assert row["decoded"] == doc["text"] and row["lossless"]


def test_encoding_of_concatenated_pieces_matches_sentencepiece(vocabulary, library):
    rng, codec = random.Random(0), Codec(vocabulary)
    for pieces in (vocabulary.pieces, [*" -=.\n\ta🦩", "   ", "ss", "▁"]):
        texts = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
        assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
            texts, num_threads=1
        )


def test_unigram_model_selects_highest_scoring_segmentation():
    words = make_toy_words()
    codec = Codec(TOY_VOCABULARY)
    scores = dict(zip(TOY_VOCABULARY.ids, TOY_VOCABULARY.scores, strict=True))
    encoded = codec.encode(pa.array(words))
    for word, ids in zip(words, encoded.to_pylist(), strict=True):
        best_score = max(
            TOY_VOCABULARY.scores[path].sum()
            for path in enumerate_segmentations(f" {word}", TOY_VOCABULARY)
        )
        assert sum(map(scores.get, ids)) == pytest.approx(best_score)
    assert codec.decode(encoded).to_pylist() == words


def test_encode_handles_ties_and_unknown_characters():
    codec = Codec(
        Vocabulary((" ", "a", "aa"), np.array([1, 2, 3]), np.array([-1.0, -1.0, -2.0]))
    )
    assert codec.encode(pa.array(["aaa", "a??a ?"])).to_pylist() == [
        [1, 2, 3],
        [1, 2, 0, 2, 1, 0],
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, "one", generate_text(150_000, 1)]
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    decoded_rows = collect_records(decode_ids(encoded_df, vocabulary, output="ids"))
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row["piece_ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )
        assert row["ids"] == row["text"]
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_decode_handles_special_and_invalid_ids(vocabulary):
    id_sequences = pa.array(
        [[1, 2], [0], [None, 10**6], [vocabulary.byte_ids[0xFF]]], pa.list_(pa.int32())
    )
    assert Codec(vocabulary).decode(id_sequences).to_pylist() == [
        "",
        "⁇ ",
        "⁇  ⁇ ",
        "�",
    ]
