"""SentencePiece encoding and decoding.

Pieces never cross word boundaries, so each task only segments words that it has not already cached.
Their lattice (see `lattice`) is relaxed from left to right, selecting one incoming edge per node:

- Unigram models select the edge on the highest-scoring path (Viterbi).
- BPE models select the edge compatible with the one selected at its start node. A segmentation matches BPE
  if and only if BPE preserves every pair of adjacent pieces, so this reproduces the model's own ids.
"""

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchflow.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    texts_to_bytes,
    texts_from_bytes,
    flatten_lists,
)
from pitchflow.llm.lattice import UNKNOWN_PIECE, Lattice, iter_lattices
from pitchflow.llm.tasks import with_computed_columns
from pitchflow.llm.vocabulary import UNKNOWN_MARK, Vocabulary
from pitchflow.llm.words import SPACE, WordCache, encode

_SMALL_EDGE_COUNT = 200
_PAIR_CACHE_SIZE = 1 << 18


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output: str = "piece_ids",
) -> DataFrame:
    """Add a column with the piece ids of each text, without a shuffle.

    Null texts yield null and empty texts yield an empty array. Each row is encoded independently, including
    duplicates. Ties between paths are broken in favor of the longer last piece.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return with_computed_columns(
        docs,
        lambda texts: {output: codec.value.encode(texts)},
        f"`{output}` array<int>",
        text_col,
    )


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each list of ids, without a shuffle.

    The result is the original text after model normalization, with U+2581 replaced by a space. Null lists
    yield null. Control ids are skipped, null and unknown ids decode to U+2047, and invalid UTF-8 to U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return with_computed_columns(
        df,
        lambda id_lists: {output: codec.value.decode(id_lists)},
        f"`{output}` string",
        ids_col,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each text, adding its `piece_ids`, the `decoded` text and a `lossless` flag.

    Equivalent to `encode_texts` followed by `decode_ids`, but uses one Python worker per task instead of two.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.value.encode(texts)
        decoded = codec.value.decode(ids)
        return {
            "piece_ids": ids,
            "decoded": decoded,
            "lossless": pc.equal(decoded, texts).fill_null(True),
        }

    return with_computed_columns(
        docs,
        encode_and_decode,
        "piece_ids array<int>, decoded string, lossless boolean",
        "text",
    )


class Codec:
    """Encodes and decodes batches within a task. Lookup tables and caches are built lazily on the executor."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = pa.array(
            [self.vocabulary.normalize(text or "") for text in texts.to_pylist()],
            pa.string(),
        )
        data, text_offsets = texts_to_bytes(normalized)
        # Each word includes its leading spaces.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, words = encode(texts_from_bytes(data, boundaries))
        ids, counts = flatten_lists(self._ids_of_words(words).take(codes))
        return pc.if_else(
            texts.is_valid(),
            to_list_array(
                ids, counts_to_offsets(counts)[boundaries.searchsorted(text_offsets)]
            ),
            None,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        ids, counts = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.vocabulary.unknown_id
        )
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(ids), counts_to_offsets(counts)), b""
        )
        dummy_prefix = self.vocabulary.normalize("a")[:-1]
        texts = [
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in joined.to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        vocabulary = self.vocabulary
        surfaces = {
            piece_id: piece.encode()
            for piece_id, piece in zip(vocabulary.ids, vocabulary.pieces, strict=True)
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        surfaces |= dict.fromkeys(vocabulary.control_ids, b"")
        vocab_size = max(*surfaces, vocabulary.unknown_id) + 1
        return pa.array(
            [
                surfaces.get(piece_id, UNKNOWN_MARK.encode())
                for piece_id in range(vocab_size)
            ]
        )

    @cached_property
    def _ids_of_words(self) -> WordCache:
        relax = (
            _MergeOrder(self.vocabulary).relax
            if self.vocabulary.is_bpe
            else self._relax_by_score
        )

        def segment(words: pa.StringArray) -> pa.ListArray:
            chunks = [
                self._follow_back(lattice, *relax(lattice))
                for lattice in iter_lattices(words, self.vocabulary)
            ]
            return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

        return WordCache(segment)

    def _relax_by_score(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning the backpointer and last piece of the best path to each node."""
        unknown_score = self.vocabulary.scores.min() - 10
        scores = np.append(self.vocabulary.scores, unknown_score)
        best_scores = np.full(len(lattice.text), -np.inf)
        best_scores[lattice.firsts] = 0
        backpointers = np.arange(len(best_scores))
        last_pieces = np.full(len(best_scores), UNKNOWN_PIECE)
        for starts, ends, pieces in lattice.steps():
            path_scores = best_scores[starts] + scores[pieces]
            np.maximum.at(best_scores, ends, path_scores)
            np.minimum.at(
                backpointers,
                ends,
                np.where(path_scores == best_scores[ends], starts, ends),
            )
            is_selected = starts == backpointers[ends]
            last_pieces[ends[is_selected]] = pieces[is_selected]
        return backpointers, last_pieces

    def _follow_back(
        self, lattice: Lattice, backpointers: np.ndarray, last_pieces: np.ndarray
    ) -> pa.ListArray:
        """Backtrack along the selected edges and return the piece ids of each word."""
        on_path = np.zeros(len(backpointers), bool)
        nodes = lattice.lasts
        while len(nodes := nodes[backpointers[nodes] < nodes]):
            on_path[nodes] = True
            nodes = backpointers[nodes]
        nodes = np.flatnonzero(on_path)
        is_unknown = last_pieces[nodes] == UNKNOWN_PIECE
        ids = np.append(self.vocabulary.ids, self.vocabulary.unknown_id)[
            last_pieces[nodes]
        ]
        n_ids = np.ones_like(nodes)
        unknown_nodes = nodes[is_unknown]
        if self.vocabulary.byte_ids:
            utf8_chars = [
                chr(code - 1).encode()
                for code in lattice.text[unknown_nodes - 1].tolist()
            ]
            n_ids[is_unknown] = [len(char_bytes) for char_bytes in utf8_chars]
            ids = np.repeat(ids, n_ids)
            ids[np.repeat(is_unknown, n_ids)] = [
                self.vocabulary.byte_ids[byte] for byte in b"".join(utf8_chars)
            ]
        else:
            n_ids[is_unknown] = np.diff(unknown_nodes, prepend=-1) > 1
            ids = np.repeat(ids, n_ids)
        word_offsets = np.append(nodes.searchsorted(lattice.firsts), len(nodes))
        return to_list_array(
            ids.astype(np.int32), counts_to_offsets(n_ids)[word_offsets]
        )


class _MergeOrder:
    """Determines which pieces can be adjacent in a BPE segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        # The last entry is a sentinel for word starts and unknown characters, which are never merged.
        self._pieces = (*vocabulary.pieces, "")
        self._scores = dict(
            zip(vocabulary.pieces, vocabulary.scores.tolist(), strict=True)
        )
        self._stays_apart = lru_cache(_PAIR_CACHE_SIZE)(self._replay)

    def relax(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the backpointer and last piece of the BPE encoding of the prefix ending at each node."""
        backpointers = np.arange(len(lattice.text))
        last_pieces = np.full(len(lattice.text), UNKNOWN_PIECE)
        n_pieces = len(self._pieces)
        for starts, ends, pieces in lattice.steps():
            pair_keys = last_pieces[starts] % n_pieces * n_pieces + pieces % n_pieces
            codes = slice(None)
            # Only deduplicate pairs in large steps; the overhead would slow the many small steps of a very long word.
            if len(pair_keys) > _SMALL_EDGE_COUNT:
                codes, pair_keys = encode(pair_keys)
            is_selected = np.fromiter(
                map(self._stays_apart, np.asarray(pair_keys).tolist()), bool
            )[codes]
            selected_ends = ends[is_selected]
            backpointers[selected_ends], last_pieces[selected_ends] = (
                starts[is_selected],
                pieces[is_selected],
            )
        return backpointers, last_pieces

    def _replay(self, pair_key: int) -> bool:
        """Return whether applying BPE merges to the characters of two pieces reproduces the same pair."""
        expected = [
            self._pieces[piece_index]
            for piece_index in divmod(pair_key, len(self._pieces))
            if self._pieces[piece_index]
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._scores.get(merged, -np.inf)
                for merged in map(str.__add__, symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == expected
