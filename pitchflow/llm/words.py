"""Vectorised word tokenisation for batches of texts. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchflow.llm.arrays import (
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    texts_to_bytes,
    texts_from_bytes,
)

SPACE = ord(" ")


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated bytes of all texts.
        text_offsets: The byte offsets of the texts in `data`.
        starts: The start byte offset of each word.
        ends: The exclusive end byte offset of each word.
        offsets: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = texts_to_bytes(texts)
        self.in_word = (self.data != SPACE) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        np.logical_and(self.in_word[:-1], self.in_word[1:], out=continues_word[1:-1])
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return get_parent_indices(self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        return encode(
            texts_from_bytes(
                self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
            )
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.text_of, values, len(self.counts)).astype(
            np.result_type(values, np.int64)
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of each n-gram of `length` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the given n-grams, each with its words joined by single spaces."""
        buffer, offsets = self._spaced
        starts = offsets[start_indices]
        ends = offsets[start_indices + lengths] - 1
        return (
            buffer[start:end]
            for start, end in zip(memoryview(starts), memoryview(ends), strict=True)
        )

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], SPACE, np.uint8)
        buffer[is_word_byte] = self.data[self.in_word]
        return buffer.tobytes(), offsets


class WordCache:
    """Caches the results of an expensive per-word function, using up to roughly `max_bytes`.

    Frequent words appear early, so a full cache stops adding entries instead of evicting any.
    """

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        max_bytes: int = 48 * 1024 * 1024,
    ):
        self._compute = compute
        self._free_bytes = max_bytes
        self._entries: list[pa.RecordBatch] = []

    def __call__(self, words: pa.StringArray) -> pa.Array:
        """Return the value for each word, computing only cache misses. `words` must be distinct."""
        cached_words = pa.chunked_array(
            [batch["word"] for batch in self._entries], pa.string()
        )
        indices = pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[indices[indices >= 0]] = False
        new_entries = pa.record_batch(
            {
                "word": words.filter(is_miss),
                "value": self._compute(words.filter(is_miss)),
            }
        )
        cached_values = pa.chunked_array(
            [batch["value"] for batch in self._entries], new_entries["value"].type
        )
        values = pa.concat_arrays(
            [*cached_values.filter(indices >= 0).chunks, new_entries["value"]]
        )
        if len(new_entries) and new_entries.nbytes <= self._free_bytes:
            self._entries.append(new_entries)
            self._free_bytes -= new_entries.nbytes
        return values.take(
            np.argsort(np.concatenate([indices[indices >= 0], np.flatnonzero(is_miss)]))
        )


def encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` and return the dense indices and the dictionary."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing. `words` must be distinct."""
    # Build the hash table on `words`, which is usually much smaller than the vocabulary.
    matches = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(words), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices
