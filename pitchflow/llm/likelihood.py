"""Score documents with a subword lattice model and a word unigram baseline.

Both models lower-case A-Z and tokenise each text into words followed by one end token.

- The *lattice model* sums a word's probability over all its segmentations into the pieces of an existing
  vocabulary, using the forward algorithm in log space. Words seen in training also get a whole-word path,
  weighted by their count minus `DISCOUNT`; the discounted mass is shared by all segmentations. The end token
  probability is also estimated from the data, and `fit_piece_probabilities` estimates that of each piece.
- The *baseline* uses add-one smoothing: a token seen `c` times has probability `(c + 1) / (N + V + 1)`, where
  the training documents have `N` tokens, `V` of them distinct.

Word counts grow with the corpus, so they stay in a distributed table. Only a limited number of the most frequent
words are broadcast. This covers most tokens and removes hot keys from the join that looks up the rest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from pitchflow.llm.arrays import to_list_array, counts_to_offsets, to_struct_array
from pitchflow.llm.lattice import UNKNOWN_PIECE, Lattice, iter_lattices
from pitchflow.llm.tasks import map_batches, iter_text_slices, with_computed_columns
from pitchflow.llm.vocabulary import Vocabulary
from pitchflow.llm.words import Words, lookup_word_indices
from pitchflow.session import materialize
from pitchflow.sources.fields import quoted

MAX_COMMON_WORDS = 500_000
DISCOUNT = 0.75

_OUTPUT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# Total pseudocount given to the vocabulary's original probabilities as a prior during fitting.
_PRIOR_PIECES = 1_000


@dataclass(frozen=True)
class WordCounts:
    """Word frequency statistics for the training documents.

    Attributes:
        table: Each `word` with its `count`.
        n_documents: The number of documents, which is also the number of end tokens.
        n_words: The total number of word occurrences.
        classes: Frequency buckets as (minimum count, number of distinct words), in descending order of count.
    """

    table: DataFrame
    n_documents: int
    n_words: int
    classes: tuple[tuple[int, int], ...]

    @property
    def n_tokens(self) -> int:
        """The total number of words and end tokens."""
        return self.n_words + self.n_documents

    @property
    def n_distinct(self) -> int:
        """The number of distinct tokens, including the end token."""
        return sum(size for _, size in self.classes) + (self.n_documents > 0)

    @property
    def spelt_share(self) -> float:
        """The probability that a word is generated from subword pieces rather than by its whole-word path."""
        return (
            DISCOUNT * sum(size for _, size in self.classes) / self.n_words
            if self.n_words
            else 1.0
        )

    def commonest(self, limit: int) -> DataFrame:
        """Return up to `limit` of the most frequent words, including only complete frequency buckets."""
        cumulative_sizes = np.cumsum([size for _, size in self.classes])
        top_buckets = self.classes[: cumulative_sizes.searchsorted(limit, "right")]
        return (
            self.table.filter(col("count") >= top_buckets[-1][0])
            if top_buckets
            else self.table.limit(0)
        )


def count_words(docs: DataFrame) -> WordCounts:
    """Count tokens across all documents, including duplicate rows. A null text contributes only its end token."""
    partial_counts = map_batches(
        docs.select("text"), _count_batch_words, "word string, count long"
    )
    table = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # With eight buckets per doubling of the count, at most a few hundred rows are collected.
    histogram = (
        table.groupBy(floor(8 * log2("count")))
        .agg(F.min("count"), count("*"), F.sum("count"))
        .collect()
    )
    buckets = sorted(
        ((min_count, size) for _, min_count, size, _ in histogram), reverse=True
    )
    return WordCounts(
        table, docs.count(), sum(total for *_, total in histogram), tuple(buckets)
    )


def fit_piece_probabilities(
    counts: WordCounts, vocabulary: Vocabulary, steps: int = 2
) -> Vocabulary:
    """Refit the piece probabilities to the training words with `steps` iterations of expectation maximisation.

    Each distinct word counts once, since the pieces mainly model rare or unseen words.
    """
    prior = _PRIOR_PIECES * np.exp(vocabulary.log_probabilities)
    words = counts.table.select("word")
    for _ in range(steps):
        broadcast_vocab = words.sparkSession.sparkContext.broadcast(vocabulary)
        expected = map_batches(
            words,
            partial(_compute_expected_counts, broadcast_vocab),
            "piece long, uses double",
        )
        totals = expected.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = np.bincount(
            totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(prior)
        )
        vocabulary = replace(
            vocabulary, scores=np.log(prior + piece_counts), is_bpe=False
        )
    return vocabulary


def score_documents(
    docs: DataFrame,
    counts: WordCounts,
    vocabulary: Vocabulary,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace `text` with its log10 probability under the lattice model (`score`) and baseline (`base_score`).

    Also adds `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`. Null or empty text is scored
    as just an end token. Rows are scored independently regardless of ID, and scores are finite even with no
    training documents. `max_common_words` limits the broadcast size and does not affect the results.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_vocab = sc.broadcast(vocabulary)

    def compute_subword_scores(words: pa.Array) -> dict[str, np.ndarray]:
        return {"spelling": compute_word_log_likelihoods(words, broadcast_vocab.value)}

    gain = _whole_word_gain(counts)
    common_words = with_computed_columns(
        counts.commonest(max_common_words),
        compute_subword_scores,
        "spelling double",
        "word",
    )
    broadcast_words = sc.broadcast(
        common_words.select(
            "word", "count", (col("spelling") + gain).alias("score")
        ).toArrow()
    )
    passthrough_cols = [
        quoted(name) for name in docs.drop("text", *_OUTPUT_COLUMNS).columns
    ]
    partial_scores = with_computed_columns(
        docs.select("text", struct(*passthrough_cols).alias("original")),
        lambda texts: _compute_partial_scores(
            texts, broadcast_words.value, broadcast_vocab.value
        ),
        "n_words long, word_score double, common_log_counts double, rare array<struct<word: string, spelling: double>>",
        "text",
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        partial_scores.select("row", inline("rare"))
        .join(counts.table.hint("merge"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
            F.sum(gain).alias("rare_gain"),
        )
    )

    n_words = col("n_words")
    n_end_tokens = counts.n_documents
    log_counts = (
        col("common_log_counts")
        + zeroifnull("rare_log_counts")
        + float(np.log10(n_end_tokens + 1))
    )
    log_total = float(np.log10(counts.n_tokens + counts.n_distinct + 1))
    log_end, log_continue = np.log10(
        np.array([n_end_tokens + 1, counts.n_words + 1]) / (counts.n_tokens + 2)
    ).tolist()
    word_penalty = log_continue + float(np.log10(counts.spelt_share))
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_word_stats.hint("merge"), "row", "left")
        .select(
            "original.*",
            (n_words + 1).alias("n_tokens"),
            (
                n_words
                - col("rare")
                + zeroifnull("n_rare_known")
                + int(n_end_tokens > 0)
            ).alias("n_known"),
            lit(counts.n_tokens).cast("long").alias("train_tokens"),
            (log_counts - (n_words + 1) * log_total).alias("base_score"),
            (
                col("word_score")
                + zeroifnull("rare_gain")
                + n_words * word_penalty
                + log_end
            ).alias("score"),
        )
    )


def compute_word_log_likelihoods(
    words: pa.StringArray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the log10 probability of each space-prefixed word, marginalised over all its segmentations.

    Out-of-vocabulary characters fall back to UTF-8 bytes, each with the probability of the rarest piece.
    """
    log_likelihoods = [
        forward[lattice.lasts]
        for lattice, forward, _ in _iter_forward_passes(words, vocabulary)
    ]
    return np.concatenate([np.empty(0), *log_likelihoods]) / np.log(10)


def _iter_forward_passes(
    words: pa.StringArray, vocabulary: Vocabulary
) -> Iterator[tuple[Lattice, np.ndarray, list]]:
    """Yield each lattice of `words`, its per-node forward log probabilities, and its weighted edges by step."""
    log_probs = vocabulary.log_probabilities
    for lattice in iter_lattices(
        pc.binary_join_element_wise("", words, " "), vocabulary
    ):
        fallback_log_probs = log_probs.min() * (
            1 + np.searchsorted(_UTF8_LENGTH_THRESHOLDS, lattice.text)
        )
        forward = np.full(len(lattice.text), -np.inf)
        forward[lattice.firsts] = 0
        steps = []
        for starts, ends, piece_ids in lattice.steps():
            edge_log_probs = np.where(
                piece_ids == UNKNOWN_PIECE,
                fallback_log_probs[starts],
                log_probs[piece_ids],
            )
            np.logaddexp.at(forward, ends, forward[starts] + edge_log_probs)
            steps.append((starts, ends, piece_ids, edge_log_probs))
        yield lattice, forward, steps


def _compute_expected_counts(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected piece counts for a task's words, weighting each segmentation by its posterior probability."""
    piece_counts = np.zeros(len(vocabulary.value.pieces))
    for batch in batches:
        for lattice, forward, steps in _iter_forward_passes(
            batch["word"], vocabulary.value
        ):
            backward = np.full(len(forward), -np.inf)
            backward[lattice.lasts] = -forward[lattice.lasts]
            for starts, ends, piece_ids, edge_log_probs in reversed(steps):
                suffix_scores = edge_log_probs + backward[ends]
                is_known = piece_ids != UNKNOWN_PIECE
                np.logaddexp.at(backward, starts, suffix_scores)
                np.add.at(
                    piece_counts,
                    piece_ids[is_known],
                    np.exp(forward[starts] + suffix_scores)[is_known],
                )
    used_ids = np.flatnonzero(piece_counts)
    yield pa.record_batch({"piece": used_ids, "uses": piece_counts[used_ids]})


def _whole_word_gain(counts: WordCounts) -> Column:
    """Return the log10 probability gain from the whole-word path, given `count` and the subword score `spelling`."""
    log_odds = log10(
        (col("count") - DISCOUNT) / (counts.spelt_share * max(counts.n_words, 1))
    ) - col("spelling")
    return greatest(log_odds, lit(0.0)) + log10(1 + F.pow(10.0, -F.abs(log_odds)))


def _count_batch_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for rows in iter_text_slices([batch]):
            codes, words = Words(pc.ascii_lower(rows["text"])).encoded()
            partial_counts.append(
                pa.record_batch({"word": words, "count": np.bincount(codes)})
            )
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _compute_partial_scores(
    texts: pa.Array, common_words: pa.Table, vocabulary: Vocabulary
) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's partial scores from broadcast data, and list its `rare` words for a later join."""
    words = Words(pc.ascii_lower(texts))
    codes, distinct_words = words.encoded()
    positions = lookup_word_indices(common_words["word"], distinct_words)
    is_common = positions >= 0
    scores, log_counts = np.zeros((2, len(distinct_words)))
    scores[is_common] = common_words["score"].to_numpy()[positions[is_common]]
    scores[~is_common] = compute_word_log_likelihoods(
        distinct_words.filter(~is_common), vocabulary
    )
    log_counts[is_common] = np.log10(
        common_words["count"].to_numpy()[positions[is_common]] + 1
    )
    is_rare = ~is_common[codes]
    rare_words = to_struct_array(
        word=distinct_words.take(codes[is_rare]), spelling=scores[codes[is_rare]]
    )
    return {
        "n_words": words.counts,
        "word_score": words.sum_per_text(scores[codes]),
        "common_log_counts": words.sum_per_text(log_counts[codes]),
        "rare": to_list_array(
            rare_words, counts_to_offsets(words.sum_per_text(is_rare))
        ),
    }
