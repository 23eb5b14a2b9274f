"""Quality rules: reject texts that are short, repetitive or have an abnormal compression ratio."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, octet_length, struct, when

from pitchflow.llm.arrays import build_interval_mask, get_parent_indices, concat_ranges
from pitchflow.llm.tasks import with_computed_columns
from pitchflow.llm.words import Words, encode

SYMBOLS = b"#*$%&|<>"

# Length in bytes, and the minimum and maximum Zstandard ratio (compressed / raw) for prose of that length.
# These defaults are wide enough for any prose. `fit_bands` narrows them to a specific corpus.
PROSE_BANDS = (
    (64, 0.45, 1.30),
    (128, 0.40, 1.15),
    (256, 0.38, 0.92),
    (512, 0.35, 0.82),
    (1_024, 0.32, 0.76),
    (4_096, 0.26, 0.70),
    (16_384, 0.20, 0.66),
    (65_536, 0.16, 0.64),
)

_REPEAT_WINDOW = 3
_STEPS_PER_DOUBLING = 16
_MIN_BIN_STEPS = 4
_RATIO_STEPS = 2_000
_MAD_TO_STDDEV = 1.4826
_SHINGLE_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, least_ratio double, greatest_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    Attributes:
        min_words: Minimum number of words.
        max_repeat_pct: Maximum percentage of words in trigrams that occur more than once in the text.
        bands: Allowed compression ratios by length. The bounds are interpolated between lengths on a
            logarithmic scale, and stay constant beyond the last one.
        chunk_bytes: Size of the chunks that are also compressed individually. They reveal low-quality sections
            that the overall ratio hides, such as an encoded blob next to boilerplate.
        max_chunk_pct: Maximum percentage of chunks outside the band for their length.
        level: Zstandard compression level the bands are calibrated for.
        max_deviations: Number of robust standard deviations between the median ratio and a fitted lower bound.
        min_class_texts: Minimum number of distinct texts needed to fit the bound for one length bin.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_chunk_pct: int = 40
    level: int = 3
    max_deviations: float = 3.5
    min_class_texts: int = 100

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given sizes in bytes."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(lengths), min_ratios), np.interp(
            log_sizes, np.log(lengths), max_ratios
        )


DEFAULT_RULES = QualityRules()


def fit_bands(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> QualityRules:
    """Return `rules` with the minimum compression ratios raised to fit a corpus. Bands are never widened.

    The fit uses all texts that pass `rules`, after removing exact duplicates and most near duplicates. Texts are
    binned by length, with at least `min_class_texts` per bin, and each bin's lower bound is `max_deviations`
    robust standard deviations below its median ratio. Beyond the outermost bins, the bound is extrapolated in
    proportion to the original one. If there are too few texts for one bin, `rules` is returned unchanged.

    The maximum ratios are not fitted, because texts just above the typical ratio are prose in rarer languages.
    Assumes most texts of each length are good. Writing systems compress differently, so fit each separately.
    """
    accepted = assess_quality(docs.select("text"), rules).filter("kept")
    quantized = with_computed_columns(
        accepted, _compute_min_hashes, "min_hash long", "text"
    ).select(
        "min_hash",
        F.round(log2(octet_length("text")) * _STEPS_PER_DOUBLING).alias("step"),
        F.round(col("compression_ratio") * _RATIO_STEPS).alias("cell"),
    )
    deduplicated = quantized.groupBy("step", "min_hash").agg(
        (F.min("cell") / _RATIO_STEPS).alias("ratio")
    )
    # Safe to collect: quantization bounds the histogram size regardless of the number of texts.
    histogram = deduplicated.groupBy("step", "ratio").count().toArrow().drop_null()
    steps, ratios, counts = (column.to_numpy() for column in histogram.columns)
    if counts.sum() < rules.min_class_texts:
        return rules
    return replace(rules, bands=_narrow_bands(steps, ratios, counts, rules))


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add quality metrics and pass/fail columns for each text, without a shuffle.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
    that duplicate an earlier line) and `n_repeat_words`. `base_failed` is true if the counts alone reject
    the text. `rejection` names the first failed rule, and `kept` is true if there is none.

    Rows are evaluated independently, so duplicate rows get identical results. A null or empty text has counts
    of 0 and a null ratio, and is rejected as `too_short`. A value exactly at a threshold passes.
    """
    with_metrics = with_computed_columns(
        docs, partial(_compute_metrics, rules), _METRICS_SCHEMA, "text"
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_pct * col(
        "n_words"
    )
    ratio = col("compression_ratio")
    n_repetitive = col("n_repetitive_chunks")
    n_incompressible = col("n_incompressible_chunks")
    too_many_bad_chunks = 100 * (
        n_repetitive + n_incompressible
    ) > rules.max_chunk_pct * col("n_chunks")
    rejection = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < col("least_ratio"), "repetitive")
        .when(ratio > col("greatest_ratio"), "incompressible")
        .when(
            too_many_bad_chunks & (n_repetitive >= n_incompressible),
            "repetitive_chunks",
        )
        .when(too_many_bad_chunks, "incompressible_chunks")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "rejection": rejection,
            "kept": rejection.isNull(),
        }
    )


def apply_quality_filter(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged. Use `fit_bands` to get corpus-specific rules."""
    return (
        assess_quality(docs.select("text", struct("*").alias("original")), rules)
        .filter("kept")
        .select("original.*")
    )


def _narrow_bands(
    steps: np.ndarray, ratios: np.ndarray, counts: np.ndarray, rules: QualityRules
) -> tuple[tuple[int, float, float], ...]:
    bin_masks = _build_length_bins(steps, counts, rules.min_class_texts)

    def compute_bin_medians(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.quantile(
                    values[mask], 0.5, weights=counts[mask], method="inverted_cdf"
                )
                for mask in bin_masks
            ]
        )

    median_steps = compute_bin_medians(steps)
    median_ratios = compute_bin_medians(ratios)
    # Ratios also decrease with length within a bin, so detrend them before taking the median absolute deviation.
    mad = np.maximum(
        compute_bin_medians(
            np.abs(ratios - np.interp(steps, median_steps, median_ratios))
        ),
        1 / _RATIO_STEPS,
    )
    lower_bounds = median_ratios - rules.max_deviations * _MAD_TO_STDDEV * mad
    bin_lengths = np.round(2 ** (median_steps / _STEPS_PER_DOUBLING)).astype(int)
    lengths = np.union1d(bin_lengths, [length for length, _, _ in rules.bands])
    min_ratios, max_ratios = rules.band(lengths)
    extrapolation_scale = np.maximum(min_ratios, 1 / _RATIO_STEPS)
    extrapolation_scale /= extrapolation_scale[
        np.searchsorted(lengths, np.clip(lengths, bin_lengths[0], bin_lengths[-1]))
    ]
    fitted_min_ratios = np.clip(
        np.interp(np.log(lengths), np.log(bin_lengths), lower_bounds)
        * extrapolation_scale,
        min_ratios,
        max_ratios,
    )
    return tuple(
        zip(
            lengths.tolist(),
            fitted_min_ratios.tolist(),
            max_ratios.tolist(),
            strict=True,
        )
    )


def _build_length_bins(
    steps: np.ndarray, counts: np.ndarray, min_texts: int
) -> list[np.ndarray]:
    """Group adjacent lengths into bins of at least `min_texts` texts, and return a mask for each bin."""
    bin_masks, bin_start = [], steps.min()
    for step in np.unique(steps):
        mask = (steps >= bin_start) & (steps < step)
        if (
            step - bin_start >= _MIN_BIN_STEPS
            and min(counts[mask].sum(), counts[steps >= step].sum()) >= min_texts
        ):
            bin_masks.append(mask)
            bin_start = step
    return [*bin_masks, steps >= bin_start]


def _compute_min_hashes(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's MinHash over the byte shingles starting at its words. Near duplicates usually share it."""
    words = Words(texts)
    in_bounds = words.starts + _SHINGLE_BYTES <= words.text_offsets[words.text_of + 1]
    shingles = np.lib.stride_tricks.sliding_window_view(
        np.pad(words.data, (0, _SHINGLE_BYTES)), _SHINGLE_BYTES
    )
    hashes = np.zeros(in_bounds.sum(), np.uint64)
    for block in shingles[words.starts[in_bounds]].view(np.uint64).T:
        hashes = (hashes ^ hashes >> 32 ^ block) * _HASH_MULTIPLIER
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.text_of[in_bounds], hashes.view(np.int64))
    return {"min_hash": min_hashes}


def _compute_metrics(
    rules: QualityRules, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    words = Words(texts)

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    is_continuation_byte = (words.data & 0xC0) == 0x80
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(words.ends - words.starts)
        - count_bytes_per_text(is_continuation_byte),
        "n_symbols": count_bytes_per_text(is_symbol[words.data]),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        "n_repeat_words": words.sum_per_text(_repeated_window_mask(words)),
        **_compute_compression_metrics(words.data, words.text_offsets, rules),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur at least twice in the same text."""
    codes, vocabulary = words.encoded()
    window_starts = words.windows(_REPEAT_WINDOW)
    window_keys = words.text_of[window_starts]
    for offset in range(_REPEAT_WINDOW):
        if (int(window_keys.max(initial=0)) + 1) * len(vocabulary) > np.iinfo(
            np.int64
        ).max:
            window_keys, _ = encode(window_keys)
        window_keys = window_keys * len(vocabulary) + codes[window_starts + offset]
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(np.diff(window_keys[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return build_interval_mask(
        repeated_starts, repeated_starts + _REPEAT_WINDOW, len(words)
    )


def _compute_compression_metrics(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        compressed_sizes = [
            len(compress(data[start:end]))
            for start, end in zip(starts, ends, strict=True)
        ]
        return np.array(compressed_sizes) / np.maximum(ends - starts, 1)

    sizes = np.diff(offsets)
    min_ratios, max_ratios = rules.band(sizes)
    n_chunks = np.where(sizes >= rules.chunk_bytes, -(-sizes // rules.chunk_bytes), 0)
    text_indices = get_parent_indices(n_chunks)
    # Align the last chunk with the end of its text, so that all chunks are the same size.
    chunk_ends = np.minimum(
        offsets[text_indices] + concat_ranges(1, n_chunks) * rules.chunk_bytes,
        offsets[text_indices + 1],
    )
    chunk_ratios = compute_ratios(chunk_ends - rules.chunk_bytes, chunk_ends)
    min_chunk_ratio, max_chunk_ratio = rules.band(rules.chunk_bytes)
    return {
        "compression_ratio": pa.array(
            compute_ratios(offsets[:-1], offsets[1:]), mask=sizes == 0
        ),
        "least_ratio": min_ratios,
        "greatest_ratio": max_ratios,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": np.bincount(
            text_indices[chunk_ratios < min_chunk_ratio], minlength=len(sizes)
        ),
        "n_incompressible_chunks": np.bincount(
            text_indices[chunk_ratios > max_chunk_ratio], minlength=len(sizes)
        ),
    }
