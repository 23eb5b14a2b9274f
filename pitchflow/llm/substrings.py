"""Exact substring deduplication: remove passages that occur more than once in a corpus, using recompression.

Each sliding window of words has an anchor, a high-level symbol shared by identical windows (see `recompression`).
Consecutive windows with the same anchor form a *span*, and Spark processes spans instead of individual windows:

1. Count the anchors. A span with a unique anchor contains no duplicates, which rules out most of the text.
2. Spans with the same anchor and the same words are full duplicates. This handles any number of exact copies.
3. If an anchor has differing spans, such as at the boundaries of a repeated passage, compare one representative
   of each variant window by window. Windows that turn out to be unique are ruled out too.

Words are compared by hash: 64 bits each for a span's anchor and words, and 128 bits for a window.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, struct, when
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pitchflow.llm import recompression
from pitchflow.llm.arrays import (
    build_interval_mask,
    to_list_array,
    counts_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_struct_array,
    texts_from_bytes,
    flatten_lists,
)
from pitchflow.llm.rows import (
    SaltedRows,
    document_key,
    skew_safe_join,
    get_unused_column_name,
)
from pitchflow.llm.tasks import map_batches, iter_text_slices, with_computed_columns
from pitchflow.llm.words import Words
from pitchflow.session import materialize
from pitchflow.sources.fields import quoted

WINDOW_WORDS = 35

# The intermediate arrays for a slice of text use many times more memory than the text itself.
_BATCH_BYTES = 512 * 1024
_DOC_KEY_SCHEMA = "number long, checksum int"
_OUTPUT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs at more than one position in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, even within one document.
    Words are matched exactly, ignoring the whitespace between them, and removed with their trailing whitespace.
    Adds `n_words` (before removal), `n_removed` and `removed_spans` (zero-based start and length, in words).

    Every row is returned. Null texts stay null with counts of 0, and texts shorter than the window are
    unchanged. Duplicate rows count as separate occurrences. `doc_id` may be null or non-unique.
    """
    if window < 1:
        raise ValueError("window must be positive")
    key = get_unused_column_name(docs, "_key")
    matches_col = get_unused_column_name(docs, "_verdicts")
    keyed_docs = docs.withColumn(key, document_key())
    shared_spans = materialize(
        _find_shared_spans(keyed_docs.select(f"{key}.*", "text"), window)
    )
    salted_docs = SaltedRows(keyed_docs, key)
    unique_windows = _find_unique_windows(salted_docs, shared_spans, window)

    matches = shared_spans.select(
        "number", "checksum", "start", "n_windows"
    ).unionByName(unique_windows, allowMissingColumns=True)
    span = when(col("start").isNotNull(), struct("start", "n_windows"))
    matches_by_doc = matches.groupBy(struct("number", "checksum").alias(key)).agg(
        struct(
            collect_set(span).alias("shared"), collect_set("single").alias("single")
        ).alias(matches_col)
    )
    joined = salted_docs.join(matches_by_doc, "left")
    input_cols = "text", f"{matches_col}.shared", f"{matches_col}.single"
    deduplicated = with_computed_columns(
        joined,
        partial(_remove_repeated_words, window),
        _OUTPUT_SCHEMA,
        *input_cols,
        size=_BATCH_BYTES,
    )
    return deduplicated.drop(key, matches_col)


def _find_shared_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once, with the occurrence count in `n_rows`.

    The texts are parsed twice because that is cheaper than materializing every span.
    """
    anchors = map_batches(
        texts.select("text"), partial(_emit_anchors, window), "anchor long"
    )
    anchor_counts = materialize(
        anchors.groupBy("anchor").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    schema = f"{_DOC_KEY_SCHEMA}, start int, n_windows int, anchor long, words long"
    return skew_safe_join(
        map_batches(texts, partial(_emit_spans, window), schema),
        anchor_counts,
        ["anchor"],
        "inner",
    )


def _find_unique_windows(docs: SaltedRows, shared: DataFrame, window: int) -> DataFrame:
    """Return the document key and start index (`single`) of each unique window within the shared spans."""
    span_variants = shared.groupBy("anchor", "words", "n_rows").agg(
        count("*").alias("copies"),
        F.min(struct("number", "checksum", "start", "n_windows")).alias("example"),
    )
    key = docs.key
    spans_col = get_unused_column_name(docs.rows, "_stretches")
    representatives = (
        span_variants.filter("copies < n_rows")
        .groupBy(struct("example.number", "example.checksum").alias(key))
        .agg(
            collect_list(struct("example.start", "example.n_windows", "copies")).alias(
                spans_col
            )
        )
    )
    # Keep all document columns so this shuffle matches the one in the removal step and Spark reuses the exchange.
    row = struct(key, *map(quoted, docs.rows.drop(key, "text").columns))
    candidates = (
        docs.join(representatives)
        .select("text", spans_col, row)
        .toDF("text", "stretches", "row")
    )
    schema = f"{_DOC_KEY_SCHEMA}, start int, copies long, high long, low long"
    windows = map_batches(candidates, partial(_emit_windows, window, key), schema)
    position_aggs = [
        F.min("number").alias("number"),
        F.min("checksum").alias("checksum"),
        F.min("start").alias("single"),
    ]
    window_counts = windows.groupBy("high", "low").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )
    return window_counts.filter("copies = 1").select("number", "checksum", "single")


def _compute_anchor_spans(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, window count and anchor of each span."""
    codes, distinct_words = words.encoded()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    window_starts = words.windows(window)
    anchors, positions = (
        values[window_starts]
        for values in recompression.find_anchors(hashes[codes], window)
    )
    # An anchor lies within its window, so a span never crosses a text boundary.
    span_starts = np.ones(len(window_starts), bool)
    span_starts[1:] = (anchors[1:] != anchors[:-1]) | (positions[1:] != positions[:-1])
    span_starts = np.flatnonzero(span_starts)
    return (
        window_starts[span_starts],
        np.diff(span_starts, append=len(window_starts)),
        anchors[span_starts].view(np.int64),
    )


def _emit_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _BATCH_BYTES):
        yield pa.record_batch(
            {"anchor": _compute_anchor_spans(Words(batch["text"]), window)[2]}
        )


def _emit_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _BATCH_BYTES):
        words = Words(batch["text"])
        span_starts, n_windows, anchors = _compute_anchor_spans(words, window)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.phrases(span_starts, n_windows + window - 1)),
            np.uint64,
        )
        span_columns = {
            "n_windows": n_windows.astype(np.int32),
            "anchor": anchors,
            "words": hashes.view(np.int64),
        }
        yield pa.record_batch(_locate_words(batch, words, span_starts) | span_columns)


def _emit_windows(
    window: int, key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _BATCH_BYTES):
        words = Words(batch["text"])
        window_starts = _get_window_starts(words, batch["stretches"])
        spans = batch["stretches"].flatten()
        hashes = np.fromiter(
            map(xxh3_128_digest, words.phrases(window_starts, window)), "S16"
        ).view(np.int64)
        copies = np.repeat(
            spans.field("copies").to_numpy(), spans.field("n_windows").to_numpy()
        )
        positions = _locate_words(
            pa.RecordBatch.from_struct_array(batch["row"].field(key)),
            words,
            window_starts,
        )
        yield pa.record_batch(
            positions | {"copies": copies, "high": hashes[::2], "low": hashes[1::2]}
        )


def _locate_words(
    keys: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Return the document key and document-relative index of each given word."""
    text_indices = words.text_of[word_indices]
    start = (word_indices - words.offsets[text_indices]).astype(np.int32)
    return {
        "number": keys["number"].take(text_indices),
        "checksum": keys["checksum"].take(text_indices),
        "start": start,
    }


def _get_window_starts(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return the first word index of every window in each text's list of spans."""
    flat_spans, counts = flatten_lists(spans)
    return concat_ranges(
        words.offsets[get_parent_indices(counts)]
        + flat_spans.field("start").to_numpy(),
        flat_spans.field("n_windows").to_numpy(),
    )


def _remove_repeated_words(
    window: int, texts: pa.Array, shared: pa.ListArray, single: pa.ListArray
) -> dict[str, pa.Array | np.ndarray]:
    words = Words(texts)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[_get_window_starts(words, shared)] = True
    unique_starts, counts = flatten_lists(single)
    is_repeated[
        words.offsets[get_parent_indices(counts)] + unique_starts.to_numpy()
    ] = False
    repeated_starts = np.flatnonzero(is_repeated)
    is_removed = build_interval_mask(
        repeated_starts, repeated_starts + window, len(words)
    )

    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.offsets] = False
    span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    span_ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    text_indices = words.text_of[span_starts]
    span_offsets = np.searchsorted(span_starts, words.offsets)

    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_offsets[text_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    cleaned_texts = texts_from_bytes(
        words.data[keep_mask],
        words.text_offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": words.sum_per_text(is_removed),
        "removed_spans": to_list_array(
            to_struct_array(
                start=span_starts - words.offsets[text_indices],
                length=span_ends - span_starts,
            ),
            span_offsets,
        ),
    }
