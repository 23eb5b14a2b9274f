"""Build a lattice of all subword segmentations for a batch of words, using a suffix array.

The words are concatenated and their suffixes sorted. All occurrences of a piece then form a contiguous range
of suffixes, located with two binary searches. Each occurrence is an edge of the lattice. Edges are sorted
by their end position within the word, so that edge relaxation can be vectorised across all words.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchflow.llm.arrays import (
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    texts_to_bytes,
)
from pitchflow.llm.tasks import iter_slices
from pitchflow.llm.vocabulary import Vocabulary, to_code_points

UNKNOWN_PIECE = -1

_BATCH_BYTES = 256 * 1024


class Lattice:
    """Segmentation lattice for a batch of words. Out-of-vocabulary characters get an `UNKNOWN_PIECE` edge.

    Attributes:
        text: The words' code points plus 1, with a 0 terminating each word. Each position is a node.
        firsts: The start node of each word.
        lasts: The end node of each word.
    """

    def __init__(self, words: pa.StringArray, vocabulary: Vocabulary):
        lengths = pc.utf8_length(words).to_numpy()
        offsets = counts_to_offsets(lengths + 1)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.text = np.zeros(offsets[-1], np.uint32)
        self.text[concat_ranges(self.firsts, lengths)] = (
            to_code_points(texts_to_bytes(words)[0].tobytes().decode()) + 1
        )

        starts, piece_ids = _find_occurrences(self.text, vocabulary.characters)
        ends = starts + np.count_nonzero(vocabulary.characters, axis=1)[piece_ids]
        is_unknown = self.text > 0
        is_unknown[starts[ends == starts + 1]] = False
        unknown_positions = np.flatnonzero(is_unknown)
        starts = np.append(starts, unknown_positions)
        ends = np.append(ends, unknown_positions + 1)
        piece_ids = np.append(piece_ids, np.full(len(unknown_positions), UNKNOWN_PIECE))

        # Downcast to a small integer type so that NumPy uses radix sort.
        position_in_word = concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max())
        )[ends]
        order = np.argsort(position_in_word, kind="stable")
        self._edges = starts[order], ends[order], piece_ids[order]
        self._steps = counts_to_offsets(np.bincount(position_in_word)[1:])

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the edges' start nodes, end nodes and piece IDs, grouped by ascending end position in the word."""
        starts, ends, piece_ids = self._edges
        for first, stop in pairwise(self._steps):
            yield starts[first:stop], ends[first:stop], piece_ids[first:stop]


def iter_lattices(words: pa.StringArray, vocabulary: Vocabulary) -> Iterator[Lattice]:
    """Yield one lattice for each consecutive, size-limited batch of `words`."""
    return (
        Lattice(words[batch_slice], vocabulary)
        for batch_slice in iter_slices(words, _BATCH_BYTES)
    )


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted by at least the first `depth` characters of each suffix."""
    char_ranks = np.cumsum(np.bincount(text) > 0)
    ranks = (char_ranks - char_ranks[0])[text]
    prefix_length = 1
    while True:
        bits_per_rank = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = np.zeros(len(text), np.int64)
        for i in range(ranks_per_key):
            keys <<= bits_per_rank
            shifted_ranks = ranks[i * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


def _find_occurrences(
    text: np.ndarray, pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and piece ID of every occurrence of `pieces` in `text`."""
    width = pieces.shape[1]
    suffixes = build_suffix_array(text, width)
    padded = np.concatenate([text, np.zeros(width, np.uint32)])
    # A strided view of fixed-width strings lets NumPy compare suffixes with pieces without copying the suffixes.
    prefixes = np.ndarray(len(text), f"U{width}", padded, strides=padded.strides)
    upper_bounds = np.where(pieces > 0, pieces, np.iinfo(np.int32).max)
    first, stop = (
        np.searchsorted(
            prefixes, bound.view(prefixes.dtype).ravel(), side, sorter=suffixes
        )
        for bound, side in ((pieces, "left"), (upper_bounds, "right"))
    )
    return suffixes[concat_ranges(first, stop - first)], get_parent_indices(
        stop - first
    )
