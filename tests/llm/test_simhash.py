"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df
from tillhouse.llm import jobs, simhash

UINT64_MASK = 2**64 - 1


def fingerprint(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + shingle_words]
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def compute_expected_groups(rows, shingle_words=3, max_distance=3):
    doc_fingerprints = [
        (doc_id, fingerprint(text, shingle_words)) for doc_id, text in rows
    ]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, max_distance)
    )
    rows_with_ids = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_component = {components[value]: doc_id for doc_id, value in rows_with_ids}
    return sort_rows(
        (doc_id, f"{value:016x}", min_id_by_component.get(components[value]))
        for doc_id, value in doc_fingerprints
    )


@pytest.mark.parametrize(("width", "distance"), [(3, 3), (1, 0)])
def test_groups_match_reference_for_edge_cases_and_near_duplicates(
    spark, width, distance
):
    rows = [
        *EDGE_CASE_ROWS,
        (200, LONG_TEXT + " more"),
        *(
            (210 + n, f"{generate_text(8, 500)} {generate_text(n, 4)}")
            for n in range(20)
        ),
    ]
    groups_df = simhash.find_near_duplicate_groups(
        documents(spark, rows), width, distance
    )
    result_df = groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert collect_sorted(result_df) == compute_expected_groups(rows, width, distance)


@pytest.mark.parametrize(("small", "crowded"), [(1_000, 1_000), (1, 1_000), (4, 24)])
def test_every_bucket_strategy_connects_all_pairs_within_hamming_distance(
    spark, monkeypatch, small, crowded
):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small)
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded)
    rng = random.Random(5)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    center = rng.getrandbits(64)
    outliers = [rng.getrandbits(64) for _ in range(100)]
    cluster = [flip_bits(center, rng.randrange(10), range(40, 64)) for _ in range(400)]
    fingerprints = {
        value - 2**63
        for value in [
            *cluster,
            *outliers,
            *(flip_bits(value, rng.choice([3, 4])) for value in outliers),
        ]
    }
    edges = collect_sorted(
        simhash.find_near_duplicate_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)), 3
        )
    )
    expected = find_pairs_within_distance(fingerprints, 3)
    assert set(map(frozenset, edges)) <= set(map(frozenset, expected))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (200, LONG_TEXT.upper().replace("É", "é"))]]
)
def test_keeps_one_unmodified_row_per_group(spark, no_broadcasts, rows):
    docs = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_sorted(deduped_df)
    ) <= set(collect_sorted(docs))
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (doc_id,)
        for doc_id, _, component_id in set(compute_expected_groups(rows))
        if doc_id == component_id
    )


def test_sample_groups_match_reference(spark, small_sample_dir):
    expected = compute_expected_groups(read_sample_rows(small_sample_dir))
    assert collect_sorted(jobs.near_duplicates(spark, small_sample_dir)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
