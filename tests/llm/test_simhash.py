"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from matchlake.llm import queries
from matchlake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)

MASK_64_BITS = (1 << 64) - 1


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def compute_reference_clusters(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    ids_by_component = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_component.setdefault(components[fingerprint], set()).add(doc_id)
    return Counter(
        (
            doc_id,
            fingerprint,
            min(ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(1 << 63)]
    for _ in range(120):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in set(fingerprints)], "fingerprint bigint"
    )
    edges = [
        tuple(row)
        for row in find_near_duplicate_edges(fingerprints_df, distance).collect()
    ]
    expected = find_pairs_within_distance(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_clusters_match_reference_on_edge_cases_and_near_duplicates(spark):
    original = prose("near", 3000)
    rows = [
        *edge_case_rows(),
        (7, original),
        (5, f"{original} and more"),
        (6, "A  b"),
        (8, "a\tB"),
    ]
    actual = group_near_duplicates(documents(spark, rows, clashing=True)).collect()
    assert Counter(
        (doc_id, bits & MASK_64_BITS, component_id)
        for doc_id, bits, component_id in actual
    ) == compute_reference_clusters(rows)
    assert [row.component_id for row in actual if row.doc_id == 7] == [5]


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = documents(spark, edge_case_rows(), clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    expected_ids = [
        1001,
        1004,
        1005,
        1006,
        1007,
        1008,
        1010,
        1011,
        1011,
        None,
        -(1 << 62),
    ]
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
    assert_extras_untouched(rows)


def test_query_matches_reference_on_sample(spark, sample_dir):
    expected = compute_reference_clusters(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = Counter(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
    assert actual == Counter(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    )
