"""Recompression (Jeż, 2015): locally consistent parsing of words into progressively longer symbols.

Two steps alternate. Block compression replaces each run of one symbol with a new symbol. Pair compression
splits the symbols into a left and a right class and merges each adjacent left-right pair. Symbol names and
classes are hashes of the merged symbols, so all tasks agree on them without a shared dictionary.

Identical passages are parsed identically, except near their boundaries. To bound that effect, each symbol
tracks its *support*: the range of words inspected to build it. A symbol is *interior* to a window of words
if its support lies within the window. Identical windows therefore have the same interior symbols regardless
of context, and select the same one as their *anchor*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Symbols of this many words rarely repeat by chance; among them, those with narrower support fit in more windows.
_MIN_ANCHOR_WORDS = 6
_NUM_LEVELS = 7
_BATCH_WINDOWS = 1 << 16
_OUT_OF_BOUNDS = 1 << 30

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering the words in [`start`, `end`) with support [`low`, `high`).

    Within a parsed text, `low` and `high` are both non-decreasing.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(values.take(indices) for values in self))


def find_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's name and starting word index for each sliding window of `window_size` words."""
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    names = np.empty(n_windows, np.uint64)
    starts = np.empty(n_windows, np.int64)
    for batch_start in range(0, n_windows, _BATCH_WINDOWS):
        batch = slice(batch_start, min(batch_start + _BATCH_WINDOWS, n_windows))
        symbols = Symbols(
            *map(
                np.concatenate,
                zip(
                    *recompress(
                        word_hashes[batch_start : batch.stop + window_size - 1]
                    ),
                    strict=True
                ),
            )
        )
        candidates = symbols.take(
            np.flatnonzero(symbols.high - window_size <= symbols.low)
        )
        anchor_indices = _find_best_interior_symbols(
            candidates, window_size, batch.stop - batch_start
        )
        names[batch], starts[batch] = (
            candidates.name[anchor_indices],
            candidates.start[anchor_indices].astype(np.int64) + batch_start,
        )
    return names, starts


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield the initial single-word symbols, then the new symbols created by each compression step."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    yield symbols
    for level in range(_NUM_LEVELS):
        symbols, runs = _merge_runs(symbols, word_hashes)
        yield runs
        symbols, pairs = _merge_pairs(symbols, level)
        yield pairs


def _merge_runs(symbols: Symbols, word_hashes: np.ndarray) -> tuple[Symbols, Symbols]:
    name, start, end, low, high = symbols
    # A neighbour's nearest word is usually enough to tell that it is a different symbol.
    first_words = word_hashes.take(start)
    last_words = word_hashes.take(end - 1)
    lookbehind = np.where(last_words[1:] == last_words[:-1], low[:-1], start[1:] - 1)
    lookahead = np.where(first_words[1:] == first_words[:-1], high[1:], end[:-1] + 1)
    low = np.minimum(
        low, np.concatenate([[-_OUT_OF_BOUNDS], lookbehind], dtype=np.int32)
    )
    high = np.maximum(
        high, np.concatenate([lookahead, [_OUT_OF_BOUNDS]], dtype=np.int32)
    )

    first_indices = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    run_lengths = np.diff(first_indices, append=len(name))
    merged = Symbols(name, start, end, low, high).take(first_indices)
    run_indices = np.flatnonzero(run_lengths > 1)
    last_indices = first_indices[run_indices] + run_lengths[run_indices] - 1
    merged.name[run_indices] = _combine_hashes(
        name[last_indices], run_lengths[run_indices].astype(np.uint64)
    )
    merged.end[run_indices], merged.high[run_indices] = (
        end[last_indices],
        high[last_indices],
    )
    return merged, merged.take(run_indices)


def _merge_pairs(symbols: Symbols, level: int) -> tuple[Symbols, Symbols]:
    name, start, end, low, high = symbols
    is_left = (name & np.uint64(1 << level)) != 0
    # A left symbol depends on the next symbol and a right symbol on the previous one, even if they do not merge.
    lookbehind = np.concatenate([[-_OUT_OF_BOUNDS], low[:-1]], dtype=np.int32)
    lookahead = np.concatenate([high[1:], [_OUT_OF_BOUNDS]], dtype=np.int32)
    low = np.where(is_left, low, np.minimum(low, lookbehind))
    high = np.where(is_left, np.maximum(high, lookahead), high)

    is_pair_start = is_left[:-1] & ~is_left[1:]
    right_indices = np.flatnonzero(is_pair_start) + 1
    merged = Symbols(name, start, end, low, high).take(
        np.flatnonzero(np.concatenate([[True], ~is_pair_start]))
    )
    pair_indices = right_indices - 1 - np.arange(len(right_indices))
    merged.name[pair_indices] = _combine_hashes(
        name[right_indices - 1], name[right_indices]
    )
    merged.end[pair_indices] = end[right_indices]
    return merged, merged.take(pair_indices)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _STEP + second
    mixed = (mixed ^ (mixed >> 30)) * _FIRST_MULTIPLIER
    mixed = (mixed ^ (mixed >> 27)) * _SECOND_MULTIPLIER
    return mixed ^ (mixed >> 31)


def _find_best_interior_symbols(
    symbols: Symbols, window_size: int, n_windows: int
) -> np.ndarray:
    """Return the index in `symbols` of each window's highest-priority interior symbol.

    Every word is interior to the windows that contain it, so one always exists. The priority is bit-packed
    into one integer: length first, then narrower support, then name, with the index as a tiebreaker.
    """
    length = np.minimum(symbols.end - symbols.start, _MIN_ANCHOR_WORDS).astype(np.int64)
    slack = np.minimum(window_size - (symbols.high - symbols.low), 0xFFF).astype(
        np.int64
    )
    priority = (
        length << 60
        | slack << 48
        | (symbols.name >> 40).astype(np.int64) << 24
        | np.arange(len(length))
    )
    # Reverse sparse table: each symbol is interior to a range of windows, covered by two overlapping
    # power-of-two blocks. Each block then propagates its maximum to its two halves in the level below.
    first_window = np.maximum(symbols.high - window_size, 0)
    last_window = np.minimum(symbols.low, n_windows - 1)
    block_levels = np.frexp(last_window - first_window + 1)[1] - 1
    sparse_table = np.zeros((window_size.bit_length(), n_windows), np.int64)
    np.maximum.at(
        sparse_table.ravel(), block_levels * n_windows + first_window, priority
    )
    np.maximum.at(
        sparse_table.ravel(),
        block_levels * n_windows + last_window + 1 - (1 << block_levels),
        priority,
    )
    for level in range(len(sparse_table) - 1, 0, -1):
        half_size = 1 << (level - 1)
        lower_row = sparse_table[level - 1]
        np.maximum(lower_row, sparse_table[level], out=lower_row)
        np.maximum(
            lower_row[half_size:],
            sparse_table[level, :-half_size],
            out=lower_row[half_size:],
        )
    return sparse_table[0] & 0xFFFFFF
