"""A hierarchical index that links 64-bit fingerprints within a Hamming distance, with no false negatives.

Fingerprints that are adjacent in Gray order share many bits, so a contiguous range can be summarised by an
internal node: a *mask* of the bits on which all members agree, and the *pattern* of those bits. If two nodes'
patterns differ at a bit in both masks, all their members differ at that bit. A child's mask is a superset of
its parent's, so these differences accumulate down the tree, and a pair of subtrees is pruned as soon as
they exceed the distance threshold (based on Tang et al., 2015).

The index has three tiers:

1. *Roots* group fingerprints by blocks of bits, chosen so that every matching pair shares at least one root.
2. Each root's fingerprints are sorted by Gray rank across the cluster and split into *pages*. The nodes above
   the pages are rows that Spark joins level by level, so a skewed root is spread over many tasks.
3. The remaining candidate page pairs are compared by traversing binary trees within each task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)
from pyspark.sql.window import Window

from pitchflow.llm.arrays import counts_to_offsets, concat_ranges, flatten_lists
from pitchflow.llm.components import merge_labels
from pitchflow.llm.tasks import map_batches, iter_slices
from pitchflow.session import materialize

BITS = 64
PAGE_SIZE = 1_024

_FANOUT = 16
_TARGET_ROOT_SIZE = 256
_MAX_ROOT_BLOCKS = 3
_BATCH_FINGERPRINTS = 200_000
_BATCH_PAIRS = 100_000
_ROOT_KEYS = ["root_mask", "root_pattern"]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have distinct values in its `fingerprint` column, and is read more than once. Each
    task returns a spanning forest of its matches to avoid emitting every pair in a dense component.
    """
    masks = build_root_masks(fingerprints.count(), max_distance)
    pages = materialize(_build_pages(fingerprints, masks, page_size))
    page_ranks = pages.select(*_ROOT_KEYS, "page", "ranks").hint("merge")
    cross_page = (
        _find_candidate_page_pairs(pages, max_distance)
        .join(
            page_ranks.withColumnsRenamed({"page": "left", "ranks": "left_ranks"}),
            [*_ROOT_KEYS, "left"],
        )
        .join(page_ranks.withColumnsRenamed({"page": "right"}), [*_ROOT_KEYS, "right"])
        .select(
            concat("left_ranks", "ranks").alias("ranks"),
            size("left_ranks").alias("n_left"),
        )
    )
    same_page = pages.select("ranks", size("ranks").alias("n_left")).filter(
        "n_left > 1"
    )
    return map_batches(
        same_page.union(cross_page),
        partial(_link_pages, max_distance),
        "left long, right long",
    )


def build_root_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build masks such that any two fingerprints within `max_distance` bits are equal under at least one.

    When split into `max_distance + n` blocks of bits, two such fingerprints share at least `n` blocks. A larger
    `n` gives more masks and smaller roots, so it grows with the fingerprint count. It does not affect the matches.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    for n_shared in range(1, _MAX_ROOT_BLOCKS + 1):
        n_blocks = max_distance + n_shared
        if n_fingerprints <= _TARGET_ROOT_SIZE * 2 ** (BITS * n_shared / n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_shared)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    """Split each root into pages of Gray `ranks`, with the bitwise AND (`all`) and OR (`any`) of the fingerprints."""
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return (
        ranked.withColumn("root_mask", explode(lit(masks).cast("array<long>")))
        .withColumn("root_pattern", expr("fingerprint & root_mask"))
        .repartitionByRange(*_ROOT_KEYS, "rank")
        .sortWithinPartitions(*_ROOT_KEYS, "rank")
        .withColumn("page", expr(f"monotonically_increasing_id() DIV {page_size}"))
        .groupBy(*_ROOT_KEYS, "page")
        .agg(
            sort_array(collect_list("rank")).alias("ranks"),
            bit_and("fingerprint").alias("all"),
            bit_or("fingerprint").alias("any"),
        )
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs of distinct pages (`left`, `right`) in each root that remain after pruning by distance."""
    position = row_number().over(Window.partitionBy(*_ROOT_KEYS).orderBy("page")) - 1
    leaves = materialize(pages.drop("ranks").withColumn("position", position))
    last_position = leaves.agg(F.max("position")).first()[0] or 0
    widths = [1]
    while widths[-1] * _FANOUT <= last_position:
        widths.append(widths[-1] * _FANOUT)

    def build_child_nodes(width: int, side: str) -> DataFrame:
        nodes = leaves.groupBy(
            *_ROOT_KEYS, expr(f"position DIV {width}").alias("node")
        ).agg(
            bit_and("all").alias("pattern"),
            bitwise_not(bit_and("all").bitwiseXOR(bit_or("any"))).alias("mask"),
            F.min("page").alias("page"),
        )
        child = struct("node", "pattern", "mask", "page").alias(f"{side}_child")
        return nodes.select(
            *_ROOT_KEYS, expr(f"node DIV {_FANOUT}").alias(side), child
        ).hint("merge")

    distance_expr = "bit_count((left_child.pattern ^ right_child.pattern) & left_child.mask & right_child.mask)"
    pairs = leaves.filter("position = 1").selectExpr(
        *_ROOT_KEYS, "0L AS left", "0L AS right"
    )
    for width in reversed(widths):
        id_field = "node" if width > 1 else "page"
        pairs = (
            pairs.join(build_child_nodes(width, "left"), [*_ROOT_KEYS, "left"])
            .join(build_child_nodes(width, "right"), [*_ROOT_KEYS, "right"])
            .filter(
                f"left_child.node <= right_child.node AND {distance_expr} <= {max_distance}"
            )
            .selectExpr(
                *_ROOT_KEYS,
                f"left_child.{id_field} AS left",
                f"right_child.{id_field} AS right",
            )
        )
    return pairs.filter("left != right")


@dataclass(frozen=True)
class _TreeLevel:
    """One level of the per-page binary trees. For a node with a single child, `first` equals `last`."""

    pattern: np.ndarray
    mask: np.ndarray
    first: np.ndarray | None = None
    last: np.ndarray | None = None


def _build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> list[_TreeLevel]:
    """Build the tree levels bottom-up, from the fingerprints to a single node per non-empty page."""
    levels = [_TreeLevel(fingerprints, ~np.zeros_like(fingerprints))]
    while sizes.max() > 1:
        children = levels[-1]
        offsets = counts_to_offsets(sizes)
        sizes = (sizes + 1) // 2
        first = np.repeat(offsets[:-1], sizes) + 2 * concat_ranges(0, sizes)
        last = np.minimum(first + 1, np.repeat(offsets[1:], sizes) - 1)
        mask = (
            children.mask[first]
            & children.mask[last]
            & ~(children.pattern[first] ^ children.pattern[last])
        )
        levels.append(_TreeLevel(children.pattern[first] & mask, mask, first, last))
    return levels


def _find_near_pairs(
    levels: list[_TreeLevel], left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Descend from node pairs in the last level, yielding bounded batches of leaf pairs within `max_distance`."""
    *lower_levels, level = levels
    differing_bits = (
        (level.pattern[left] ^ level.pattern[right])
        & level.mask[left]
        & level.mask[right]
    )
    is_near = np.bitwise_count(differing_bits) <= max_distance
    left, right = left[is_near], right[is_near]
    if not lower_levels:
        yield left, right
        return
    for start in range(0, len(left), _BATCH_PAIRS):
        lefts, rights = (nodes[start : start + _BATCH_PAIRS] for nodes in (left, right))
        left_child = level.first[lefts] + np.array([[0], [0], [1], [1]])
        right_child = level.first[rights] + np.array([[0], [1], [0], [1]])
        is_valid = (
            (left_child <= level.last[lefts])
            & (right_child <= level.last[rights])
            & (left_child <= right_child)
        )
        yield from _find_near_pairs(
            lower_levels, left_child[is_valid], right_child[is_valid], max_distance
        )


def _link_pages(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for fingerprints within `max_distance` bits.

    Each row's `ranks` holds either one page to compare with itself, or two pages split at index `n_left`.
    """
    for rows in (
        batch[part]
        for batch in batches
        for part in iter_slices(batch["ranks"], _BATCH_FINGERPRINTS)
    ):
        ranks, n_total = flatten_lists(rows["ranks"])
        ranks = ranks.to_numpy().view(np.uint64)
        n_left = rows["n_left"].to_numpy()
        fingerprints = ranks ^ (ranks >> 1)
        levels = _build_trees(
            fingerprints, np.column_stack([n_left, n_total - n_left]).ravel()
        )
        tree_offsets = counts_to_offsets(1 + (n_total > n_left))
        distinct, codes = np.unique(fingerprints.view(np.int64), return_inverse=True)
        labels = np.arange(len(distinct))
        for left, right in _find_near_pairs(
            levels, tree_offsets[:-1], tree_offsets[1:] - 1, max_distance
        ):
            labels = merge_labels(labels, codes[left], codes[right])
        is_linked = distinct != distinct[labels]
        yield pa.record_batch(
            {"left": distinct[is_linked], "right": distinct[labels[is_linked]]}
        )
