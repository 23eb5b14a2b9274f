"""Near-duplicate detection with SimHash fingerprints and a Gray-order index."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from pitchflow.llm.arrays import get_parent_indices, concat_ranges
from pitchflow.llm.components import connected_components
from pitchflow.llm.gray_index import link_fingerprints
from pitchflow.llm.rows import document_key, skew_safe_join
from pitchflow.llm.tasks import with_computed_columns
from pitchflow.llm.words import Words
from pitchflow.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a `fingerprint` column with the 64-bit SimHash of each text.

    ASCII letters are lowercased, then each shingle of `shingle_words` words is space-joined and hashed with XXH64.
    A shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes, so ties
    yield 0. Null texts and texts with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return with_computed_columns(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long", "text"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for every input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the minimum `doc_id`
    in the connected component. Duplicate rows are preserved, and all texts with no words form one group.
    Rows with a null `doc_id` are grouped normally; `component_id` is null if every id in the group is null.
    """
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    grouped = materialize(_group_fingerprints(fingerprints, "doc_id", max_distance))
    components = grouped.groupBy("root").agg(
        F.min("least").alias("component_id"), count("*").alias("n_rows")
    )
    labeled = skew_safe_join(
        grouped.withColumnRenamed("n_rows", "n_docs"), materialize(components), ["root"]
    )
    duplicates = labeled.filter("n_docs > 1 OR n_rows > 1").selectExpr(
        "fingerprint", "component_id", "n_docs AS n_rows"
    )
    return skew_safe_join(
        fingerprints, materialize(duplicates), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` (nulls last) in each group from `find_near_duplicate_groups`.

    Rows are returned unchanged. If several rows share that id, only one is kept, whether or not they are identical.
    """
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", document_key().alias("key")
    )
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).select(
            sort_key.alias("precedence"), "fingerprint"
        )
    )
    grouped = _group_fingerprints(fingerprints, "precedence", max_distance)
    canonical_keys = (
        grouped.groupBy("root").agg(F.min("least")["key"].alias("key")).select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("original"))
    # Drop exact duplicates before the shuffle so that heavily repeated rows cannot skew a partition.
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys.hint("merge"), "key")
        .select("original.*")
    )


def _group_fingerprints(
    fingerprints: DataFrame, order_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `n_rows`, minimum `order_col` (`least`) and component `root`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(order_col).alias("least"), count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_lengths > 0, words.counts - shingle_lengths + 1, 0)
    text_indices = get_parent_indices(n_shingles)
    shingles = words.phrases(
        concat_ranges(words.offsets[:-1], n_shingles), shingle_lengths[text_indices]
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, _SEED) for shingle in shingles),
        np.uint64,
        len(text_indices),
    )
    # Building a histogram per byte takes 8 passes over the hashes, instead of 64 to count each bit.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {"fingerprint": np.packbits(majority_bits, axis=1).view(np.int64).ravel()}
