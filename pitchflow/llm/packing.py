"""Pack tokenized documents into fixed-length training sequences, with little padding and few splits.

Each task tokenizes its documents and buffers them in pools of bounded size, so there is no shuffle and no
key skew. A document longer than a sequence fills whole sequences first. Its remainder and all shorter
documents are partitioned into sequences of near-equal length by multiway differencing (see `differencing`).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, spark_partition_id

from pitchflow.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
    flatten_lists,
)
from pitchflow.llm.differencing import Window, build_balanced_windows, merge_partitions
from pitchflow.llm.tasks import map_batches, iter_text_slices
from pitchflow.llm.token_ids import TokenEncoder

BYTES_PER_ID = 4

_PARTITION_ID_SHIFT = 33
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to each document.
        pad_id: Padding token id. A sequence whose length is a power of two trains well as is and is not padded.
        max_padding: Maximum fraction of padding in a pool, excluding its last sequence. If the pieces do not
            pack that tightly, overflow is split off and redistributed to shorter sequences by differencing.
        pool_tokens: A pool is flushed once it has this many tokens. Larger pools pack more tightly.
    """

    capacity: int = 2_048
    end_id: int = 1
    pad_id: int = 0
    max_padding: float = 0.003
    pool_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "capacity must be positive, and max_padding at least 0 and less than 1"
            )


DEFAULT_PACKING = PackingConfig()


class _Piece(NamedTuple):
    doc: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame, encoder: TokenEncoder, config: PackingConfig = DEFAULT_PACKING
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence with a unique `sequence_id`.

    `ids` holds `n_tokens` token ids followed by padding, as little-endian 32-bit integers. `pieces` records
    their source: the `length` tokens at `offset` come from position `start` of document `doc_id`, which has
    `doc_tokens` tokens in total.

    Every input token belongs to exactly one piece. A null or empty text yields only the end token. Duplicate
    rows are all packed, a null `doc_id` is preserved, and pieces of equal length are placed in input order.
    Empty input yields no sequences. Which documents share a sequence depends on the input partitioning.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in _iter_encoded_pools(batches, broadcast_encoder.value, config):
            sequences = _pack_pool(
                pool,
                config,
                (pool["task"][0].as_py() << _PARTITION_ID_SHIFT) + n_sequences,
            )
            n_sequences += len(sequences)
            yield sequences

    texts = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("task")
    )
    return map_batches(texts, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of the sequence's `ids`."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids",
        expr(f"substring(ids, {BYTES_PER_ID} * offset + 1, {BYTES_PER_ID} * length)"),
    )


def _iter_encoded_pools(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield pools of tokenized documents, with the end token appended to each document's `ids`."""
    pool, n_tokens = [], 0
    for batch in iter_text_slices(batches):
        ids, counts = flatten_lists(encoder(batch["text"]))
        ids = np.insert(ids.to_numpy(), counts_to_offsets(counts)[1:], config.end_id)
        pool.append(
            batch.drop_columns("text").append_column(
                "ids", to_list_array(ids, counts_to_offsets(counts + 1))
            )
        )
        if (n_tokens := n_tokens + len(ids)) >= config.pool_tokens:
            yield pa.concat_batches(pool)
            pool, n_tokens = [], 0
    if pool:
        yield pa.concat_batches(pool)


def _pack_pool(
    pool: pa.RecordBatch, config: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    ids, doc_tokens = flatten_lists(pool["ids"])
    doc_tokens = doc_tokens.astype(np.int64)
    plan = _plan_sequences(doc_tokens.tolist(), config)
    doc_indices, starts, lengths = np.array(
        [piece for sequence in plan for piece in sequence]
    ).T
    n_pieces = [len(sequence) for sequence in plan]
    piece_offsets = counts_to_offsets(n_pieces)
    token_offsets = counts_to_offsets(lengths)
    n_tokens = np.diff(token_offsets[piece_offsets])
    padded_ids = np.full((len(n_pieces), config.capacity), config.pad_id, "<u4")
    padded_ids[np.arange(config.capacity) < n_tokens[:, None]] = ids.to_numpy()[
        concat_ranges(counts_to_offsets(doc_tokens)[doc_indices] + starts, lengths)
    ]
    pieces = to_struct_array(
        doc_id=pool["doc_id"].take(doc_indices),
        start=starts,
        length=lengths,
        doc_tokens=doc_tokens[doc_indices],
        offset=token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], n_pieces),
    )
    output_lengths = np.where(
        np.bitwise_count(n_tokens) == 1, n_tokens, config.capacity
    )
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(padded_ids)),
            "n_tokens": n_tokens,
            "ids": pa.array(
                [
                    row[:length].tobytes()
                    for row, length in zip(padded_ids, output_lengths, strict=True)
                ]
            ),
            "pieces": to_list_array(pieces, piece_offsets),
        }
    )


def _plan_sequences(doc_tokens: list[int], config: PackingConfig) -> list[list[_Piece]]:
    """Split documents into pieces and return the pieces assigned to each sequence."""
    capacity = config.capacity
    pieces = [
        _Piece(doc_index, start, min(n_tokens - start, capacity))
        for doc_index, n_tokens in enumerate(doc_tokens)
        for start in range(0, n_tokens, capacity)
    ]
    full_sequences = [[piece] for piece in pieces if piece.length == capacity]
    short_pieces = [piece for piece in pieces if piece.length < capacity]
    if not short_pieces:
        return full_sequences
    max_windows = math.ceil(
        sum(doc_tokens) / (1 - config.max_padding) / capacity
    ) - len(full_sequences)
    windows = build_balanced_windows(
        [piece.length for piece in short_pieces], capacity, max_windows
    )
    # The least-loaded window always has spare capacity and receives a piece, so the overflow shrinks each iteration.
    while overflow_indices := _trim_overflow(windows, short_pieces, capacity):
        windows = merge_partitions(
            [
                windows,
                *(
                    [(short_pieces[index].length, [index])]
                    for index in overflow_indices
                ),
            ],
            max_windows,
        )
    return full_sequences + [
        sorted(short_pieces[index] for index in piece_indices)
        for _, piece_indices in windows
    ]


def _trim_overflow(
    windows: list[Window], pieces: list[_Piece], capacity: int
) -> list[int]:
    """Trim `windows` to `capacity` in place, splitting `pieces` as needed, and return the removed pieces' indices."""
    overflow_indices = []
    for window_index, (load, piece_indices) in enumerate(windows):
        while load > capacity:
            doc_index, start, length = pieces[piece_indices[-1]]
            excess = min(load - capacity, length)
            if excess < length:
                pieces[piece_indices[-1]] = _Piece(doc_index, start, length - excess)
                pieces.append(_Piece(doc_index, start + length - excess, excess))
                piece_indices.append(len(pieces) - 1)
            overflow_indices.append(piece_indices.pop())
            load -= excess
        windows[window_index] = load, piece_indices
    return overflow_indices
