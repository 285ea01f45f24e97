"""Tests for exact deduplication against a group-by-text reference, including fingerprint collisions."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted,
    run_reference_query,
)
from tests.support import assert_frames_equal
from tillhouse.llm import exact_dedup, jobs


def compute_expected_groups(rows):
    rows = [(doc_id, text or "") for doc_id, text in rows]
    group_sizes = Counter(text for _, text in rows)
    canonical_ids = {
        text: doc_id
        for doc_id, text in sorted(
            rows, key=lambda row: (row[0] is not None, row[0] or 0)
        )
    }
    return sort_rows(
        (
            doc_id,
            copies,
            canonical_ids[text],
            group_sizes[text],
            doc_id == canonical_ids[text],
        )
        for (doc_id, text), copies in Counter(rows).items()
    )


def collect_duplicate_groups(spark, rows, **options):
    return collect_sorted(
        exact_dedup.find_exact_duplicate_groups(documents(spark, rows), **options).drop(
            "text_key"
        )
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1_000])
def test_fingerprint_matches_full_text_polynomial_hash_for_any_chunk_size(
    spark, chunk_bytes
):
    text = "Chunks may end inside é or 😀." * 3
    residues = [
        sum(byte * base**n for n, byte in enumerate(text.encode())) % p
        for base, p in exact_dedup.POLYNOMIALS
    ]
    fingerprints_df = exact_dedup.compute_fingerprints(
        documents(spark, [(1, text), (1, text), (2, None)]), chunk_bytes
    )
    assert collect_sorted(fingerprints_df.drop("text_key")) == [
        (1, 2, [len(text.encode()), *residues]),
        (2, 1, [0, 0, 0]),
    ]


def test_handles_edge_cases_and_long_texts_with_different_suffixes(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (200, LONG_TEXT),
        (201, LONG_TEXT[:-1] + "?"),
        (202, "One"),
        (203, "one "),
    ]
    assert collect_duplicate_groups(spark, rows) == compute_expected_groups(rows)


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark, no_broadcasts):
    # With base 1 a fingerprint is the sum of the bytes, so these all collide.
    texts = ["same-abc", "same-cba", "same-abc", "emas-abc", "same-cba"]
    rows = [*enumerate(texts), (4, "same-cba"), (None, "same-abc")]
    assert collect_duplicate_groups(
        spark, rows, chunk_bytes=4, polynomials=[(1, 101)]
    ) == compute_expected_groups(rows)


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (300, "twice"), (300, "twice")]]
)
def test_keeps_one_unmodified_row_per_distinct_text(spark, rows):
    docs = documents(spark, rows)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_sorted(deduped_df)
    ) <= set(collect_sorted(docs))
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (doc_id,)
        for doc_id, *_, is_canonical in compute_expected_groups(rows)
        if is_canonical
    )


def test_sample_duplicate_groups_match_reference_sql(spark, sample_dir):
    assert_frames_equal(
        jobs.exact_duplicates(spark, sample_dir),
        run_reference_query(sample_dir, "exact_duplicates"),
    )
