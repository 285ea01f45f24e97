"""Tests for benchmark decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    compute_expected_rows,
    generate_text,
    run_reference_query,
)
from tests.support import assert_frames_equal, create_df, get_physical_plan
from tillhouse.llm import decontamination, jobs
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.session import materialize


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_brute_force_scorer(
    items, window_words=13, shingle_words=5, min_containment=1.0
):
    windows = [
        (item_id, words[start : start + window_words])
        for item_id, words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        )
        for start in range(max(len(words) - window_words + 1, bool(words)))
    ]

    def meets_containment(window, candidate):
        starts = range(max(len(window) - shingle_words + 1, 1))
        return sum(
            window[n : n + shingle_words] == candidate[n : n + shingle_words]
            for n in starts
        ) >= min_containment * len(starts)

    def score_text(text):
        words, matched_positions, item_ids = tokenize_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                if (
                    candidate == window
                    or min_containment < 1
                    and meets_containment(window, candidate)
                ):
                    matched_positions |= set(range(start, start + len(window)))
                    item_ids |= {item_id} - {None}
        runs = [
            list(run)
            for is_match, run in itertools.groupby(
                range(len(words)), matched_positions.__contains__
            )
            if is_match
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        return (
            len(words),
            len(matched_positions),
            spans,
            sorted(item_ids),
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        )

    return score_text


def found(spark, rows, items, **options):
    benchmark_df = create_df(
        spark, "item_id long, text string, words int, window int", items
    )
    return collect_sorted(
        find_contamination(documents(spark, rows), benchmark_df, **options).drop(
            "text_key"
        )
    )


PASSAGE = generate_text(20, 20).split()
BENCHMARK_ITEMS = [
    (1, " ".join(PASSAGE)),
    (1, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[5:18])),
    (2, "two, words"),
    (3, "ÉCOLE"),
    (4, "école"),
    (None, generate_text(4, 30)),
    (5, None),
    (6, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (200, " ".join(PASSAGE[:12])),
    (201, "-\n".join(PASSAGE[:13]).replace("a", "A")),
    (202, f"{generate_text(21, 247)} {' '.join(PASSAGE[7:])}"),
    (203, f"{generate_text(21, 248)} {' '.join(PASSAGE[7:])}"),
    (204, " ".join([*PASSAGE, "between", *PASSAGE[5:18], *PASSAGE[:13]])),
    (205, f"{LONG_TEXT} {' '.join(PASSAGE)}"),
    *[(206, " ".join(PASSAGE))] * 2,
    (206, "clean"),
]


def test_handles_edge_cases_short_items_and_contamination_threshold(spark):
    actual = found(spark, ROWS, BENCHMARK_ITEMS)
    assert actual == compute_expected_rows(
        ROWS, make_brute_force_scorer(BENCHMARK_ITEMS)
    )
    assert [row[-1] for row in actual if row[0] in range(200, 206)] == [
        False,
        True,
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_prefix_filtering_finds_all_matches_in_repetitive_text(
    spark, no_broadcasts, containment
):
    rng = random.Random(6)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(25)]
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(3, 10)))) for n in range(20)
    ]
    expected = compute_expected_rows(
        rows, make_brute_force_scorer(items, 6, 2, containment)
    )
    assert (
        found(
            spark,
            rows,
            items,
            window_words=6,
            shingle_words=2,
            min_containment=containment,
        )
        == expected
    )


def test_empty_inputs_produce_no_matches(spark):
    assert found(spark, [], BENCHMARK_ITEMS) == []
    assert found(spark, [(1, "two words"), (2, None)], []) == [
        (1, 2, 0, [], [], False),
        (2, 0, 0, [], [], False),
    ]


def test_drops_only_contaminated_rows_without_python_udfs_or_cross_joins(
    spark, monkeypatch
):
    plans = []
    score_text = make_brute_force_scorer(BENCHMARK_ITEMS)
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    clean_df = drop_contaminated(
        documents(spark, ROWS),
        create_df(spark, "item_id long, text string", BENCHMARK_ITEMS),
    )
    assert collect_sorted(clean_df) == collect_sorted(
        documents(spark, [row for row in ROWS if not score_text(row[1])[-1]])
    )
    assert plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_sample_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(sample_dir, "benchmark_overlap")
    assert True in expected["contaminated"].to_pylist()
    assert_frames_equal(jobs.benchmark_overlap(spark, sample_dir), expected)
