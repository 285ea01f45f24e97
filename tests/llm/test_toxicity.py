"""Tests for toxicity scoring on held-out texts. Made-up nonsense words stand in for toxic terms."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    is_in_fold,
    sort_rows,
    collect_sorted,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df
from tillhouse.llm import jobs
from tillhouse.llm.toxicity import filter_toxic_docs, fit_toxicity, score_toxicity


def make_text_with_phrases(seed, *phrases):
    return " ".join(
        f"{generate_text(10 * seed + n, 15)} {phrase}"
        for n, phrase in enumerate(phrases)
    )


def fit_model(spark, examples, **fit_kwargs):
    label_rows = [(n, label) for n, (_, label) in enumerate(examples)]
    labels = create_df(
        spark, "doc_id long, toxic int", [*label_rows, *label_rows, (None, 1)]
    )
    return fit_toxicity(
        documents(spark, [(n, text) for n, (text, _) in enumerate(examples)]),
        labels,
        **fit_kwargs,
    )


# Both classes use "wet" and "sock" equally often, but only the toxic class contains the bigram "wet sock".
EXAMPLES = [
    *((make_text_with_phrases(n, "wet", "sock"), 0) for n in range(300)),
    *(
        (make_text_with_phrases(n, "grumbok", "wet", "grumbok", "sock"), 1)
        for n in range(300, 350)
    ),
    *((make_text_with_phrases(n, "wet sock", ""), 1) for n in range(350, 400)),
    (make_text_with_phrases(400, "grumbok"), None),
    (None, 0),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, EXAMPLES)


def test_model_learns_toxic_words_inflections_and_bigrams(spark, model):
    cases = [
        ("GRUMBOK!", "grumbok"),
        ("grumbish", "grumbles", "grumby"),
        ("wet sock",),
        ("sock", "wet"),
        ("unseen",),
    ]
    scores = score_toxicity(
        documents(
            spark,
            [
                (n, make_text_with_phrases(500 + n, *case))
                for n, case in enumerate(cases)
            ],
        ),
        model,
    )
    assert [score >= 0.5 for _, score in collect_sorted(scores)] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_score_is_normalized_by_full_text_length(spark, model):
    rows = [(1, LONG_TEXT + " grumbok" * 2), (2, LONG_TEXT + " grumbok" * 2_000)]
    assert [
        score >= 0.5
        for _, score in collect_sorted(score_toxicity(documents(spark, rows), model))
    ] == [False, True]


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = collect_sorted(score_toxicity(docs, model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert collect_sorted(
        filter_toxic_docs(docs.union(documents(spark, [(7, "grumbok grumbok")])), model)
    ) == collect_sorted(docs)
    assert collect_sorted(score_toxicity(documents(spark, []), model)) == []


def test_toxic_near_duplicates_do_not_inflate_scores_of_benign_words(spark):
    passage = "an unusual but entirely harmless passage about gardening tools"
    model = fit_model(
        spark, [*EXAMPLES, *((f"{passage} grumbok {n} grumbok", 1) for n in range(100))]
    )
    [(_, score)] = collect_sorted(
        score_toxicity(documents(spark, [(1, passage)]), model)
    )
    assert score < 0.1


@pytest.mark.parametrize(
    ("examples", "bounds"),
    [([], {}), (EXAMPLES[:20], {}), (EXAMPLES, {"sample_bytes": 10})],
)
def test_model_trained_without_toxic_examples_filters_nothing(spark, examples, bounds):
    docs = documents(spark, [(1, "grumbok grumbok"), (2, None)])
    assert collect_sorted(
        filter_toxic_docs(docs, fit_model(spark, examples, **bounds))
    ) == collect_sorted(docs)


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_by_id = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = collect_sorted(jobs.toxicity_scores(spark, data_dir))
    assert [row[:2] for row in scored_rows] == sort_rows(
        (doc_id, is_in_fold(doc_id, 5, 0)) for doc_id, _ in read_sample_rows(data_dir)
    )
    labels, predicted = np.array(
        [
            (labels_by_id[row[0]], row[3])
            for row in scored_rows
            if row[1] and row[0] in labels_by_id
        ]
    ).T
    assert predicted[labels == 1].mean() > 0.9 and predicted[labels == 0].mean() < 0.01
