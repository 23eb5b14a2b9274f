"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pitchflow.llm import queries, simhash
from pitchflow.llm.components import connected_components
from pitchflow.llm.gray_index import link_fingerprints, build_root_masks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import values


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        return node if parents[node] == node else find(parents[node])

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return {node: find(node) for node in nodes}


def is_within_hamming_distance(left, right, max_distance=4):
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in sample_docs
    }
    roots = reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair))
        ],
    )
    assert len(set(roots.values())) < len(set(fingerprints.values()))
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert values(queries.simhash_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize(("page_size", "max_distance"), [(3, 4), (1_024, 2)])
def test_index_preserves_connectivity_with_skewed_roots(spark, page_size, max_distance):
    rng = random.Random(page_size)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(30, 64), rng.randint(0, 7)))
        for _ in range(900)
    ]
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = values(link_fingerprints(fingerprints_df, max_distance, page_size))
    expected = reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair, max_distance)
        ],
    )
    assert 3 < len(set(expected.values())) < len(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(0, 5), (10**8, 15), (10**11, 35)]
)
def test_similar_fingerprints_share_a_root_across_index_sizes(n_fingerprints, n_masks):
    masks = build_root_masks(n_fingerprints, 4)
    assert len(masks) == n_masks
    for bits in combinations([*range(8), 63], 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-20, 20), 12)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, node) for node in range(100, 140)),
        (900, 900),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_assigns_groups_to_edge_case_rows(spark):
    long_text = generate_text(200_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (21, f"{long_text} more"),
        (None, "ONE"),
    ]
    rows += [(None, "no id at all"), (30, "two shingles make a tie")]
    groups = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    components = {0: 0, 1: 0, 2: 0, 21: 20, "ONE": 3}
    expected = [
        (
            doc_id,
            reference_fingerprint(text),
            components.get(doc_id, components.get(text, doc_id)),
        )
        for doc_id, text in rows
    ]
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first_text = generate_text(3_000, 2)
    second_text = generate_text(100, 3)
    rows = [
        (None, first_text),
        (7, first_text),
        (7, first_text),
        (9, f"{first_text} more"),
        (None, second_text),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text", "key") == [
        (None, second_text, "extra"),
        (3, None, "extra"),
        (7, first_text, "extra"),
    ]


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
