"""Tests for multiway differencing and for sequence packing, compared with reference token ids."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pitchflow.llm import queries
from pitchflow.llm.differencing import build_balanced_windows, partition_by_differencing
from pitchflow.llm.packing import PackingConfig, pack_documents
from pitchflow.llm.token_ids import TokenEncoder
from pitchflow.llm.vocabulary import read_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer_file(spark, queries.PACKING_TOKENIZER).decode()


def reference_token_ids(definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("count", "loads"),
    [(1, [30]), (2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])],
)
def test_differencing_matches_hand_computed_loads(count, loads):
    assert (
        sorted(load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], count))
        == loads
    )


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(build_balanced_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(build_balanced_windows([8, 7, 6, 5, 4], 15)) == 3
    assert sorted(
        load for load, _ in build_balanced_windows([8, 7, 6, 5, 4], 15, max_windows=2)
    ) == [14, 16]


def test_window_loads_are_balanced():
    lengths = random.Random(0).choices(range(1, 400), k=3_000)
    windows = build_balanced_windows(lengths, 2_048)
    assert sorted(piece for _, pieces in windows for piece in pieces) == list(
        range(len(lengths))
    )
    assert all(
        2_030 < load == sum(lengths[piece] for piece in pieces) <= 2_048
        for load, pieces in windows
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(spark, name):
    definition = read_tokenizer_file(spark, name).decode()
    rng = random.Random(0)
    fragments = [*" \n\t'sAΣİ1.́  \x85", "ll", "word", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    assert TokenEncoder(definition)(pa.array(texts)).to_pylist() == reference_token_ids(
        definition, texts
    )


def test_sample_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample_dir, sample_docs, definition
):
    encoded = reference_token_ids(definition, [doc["text"] for doc in sample_docs])
    ids_by_doc = {
        doc["doc_id"]: np.array([*token_ids, 1], "<u4")
        for doc, token_ids in zip(sample_docs, encoded, strict=True)
    }
    pieces = collect_records(queries.packed_pieces(spark, sample_dir))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2_048 and sequence_lengths.total() > 0.985 * 2_048 * len(sequence_lengths)


def test_packs_edge_case_rows_without_losing_tokens(spark, definition):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_text(60_000, 1)),
        (21, "a " * 63),
        *[(22, "twice")] * 2,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    sequences = collect_records(
        pack_documents(
            docs, TokenEncoder(definition), PackingConfig(capacity=64, pad_id=7)
        )
    )
    actual = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        n_tokens = sequence["n_tokens"]
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )
        for piece in sequence["pieces"]:
            actual[piece["doc_id"]] += enumerate(
                ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
    expected = defaultdict(list)
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(definition, [text for _, text in rows]), strict=True
    ):
        expected[doc_id] += enumerate([*ids, 1])
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert (
        pack_documents(make_documents_df(spark, []), TokenEncoder(definition)).collect()
        == []
    )


def test_splits_equal_length_documents_that_do_not_fit_together(spark, definition):
    docs = make_documents_df(
        spark, [(doc_id, "a " * 34) for doc_id in range(300)]
    ).coalesce(1)
    assert (
        pack_documents(
            docs, TokenEncoder(definition), PackingConfig(capacity=64)
        ).count()
        <= 166
    )


@pytest.mark.parametrize(("n_words", "width"), [(7, 8), (8, 2_048)])
def test_pads_sequence_unless_length_is_a_power_of_two(
    spark, definition, n_words, width
):
    (sequence,) = pack_documents(
        make_documents_df(spark, [(1, "a " * n_words)]), TokenEncoder(definition)
    ).collect()
    assert len(sequence.ids) == 4 * width
