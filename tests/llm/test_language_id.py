"""Tests for language profiles against a reference implementation, and for accuracy on held-out documents."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    is_in_fold,
    collect_sorted,
    compute_expected_rows,
    read_sample_rows,
)
from tests.support import create_df
from tillhouse.llm import jobs, language_id
from tillhouse.llm.language_id import identify_languages, fit_language_prototypes

EXAMPLES = [
    ("the weather is nice and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    ("the weather is nice and the children are playing in the garden", "en-copy"),
    ("der Garten ist groß", "de"),
    ("never learned", None),
    (None, "silent"),
]


def compute_reference_profile(text):
    def encode_letter(letter, shift):
        bits = np.unpackbits(
            np.frombuffer(hashlib.shake_128(letter.encode()).digest(256), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    letters = "".join(
        character if character.isalpha() else " " for character in f" {text} ".lower()
    )
    trigrams = Counter(
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    )
    return sum(
        round(count**0.5)
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in trigrams.items()
    )


@pytest.fixture(scope="module")
def prototypes(spark):
    return fit_language_prototypes(
        create_df(spark, "text string, lang string", EXAMPLES)
    )


def test_score_is_cosine_similarity_of_trigram_hypervectors(spark, prototypes):
    text = "Die Kinder, die Kinder, die KINDER sind im Garten!"
    doc_profile = compute_reference_profile(text)
    german_profile = sum(
        compute_reference_profile(example) for example, lang in EXAMPLES if lang == "de"
    )
    assert dict(collect_sorted(prototypes.table))["de"] == german_profile.tolist()
    cosine = (
        doc_profile
        @ german_profile
        / np.linalg.norm(doc_profile)
        / np.linalg.norm(german_profile)
    )
    assert collect_sorted(
        identify_languages(documents(spark, [(1, text)]), prototypes)
    ) == [(1, "de", pytest.approx(cosine))]


@pytest.mark.parametrize("at_once", [2, 100])
def test_ties_break_alphabetically_and_long_text_is_not_truncated(
    spark, prototypes, monkeypatch, at_once
):
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", at_once)
    rows = [
        (1, "the children"),
        (2, "1 " * 400_000 + "дети в саду"),
        (3, "12 ... ́ 😀"),
    ]
    predictions = collect_sorted(
        identify_languages(documents(spark, rows), prototypes), "doc_id", "lang_pred"
    )
    assert predictions == [(1, "en"), (2, "ru"), (3, "und")]


def test_only_texts_without_letters_are_undetermined(spark, prototypes):
    predictions_df = identify_languages(documents(spark, EDGE_CASE_ROWS), prototypes)
    checks_df = predictions_df.selectExpr(
        "doc_id",
        "lang_pred != 'und'",
        "score BETWEEN 0 AND if(lang_pred = 'und', 0, 1)",
    )
    assert collect_sorted(checks_df) == compute_expected_rows(
        EDGE_CASE_ROWS, lambda text: (any(map(str.isalpha, text)), True)
    )


def test_handles_empty_training_set_and_empty_input(spark, prototypes):
    empty_prototypes = fit_language_prototypes(
        create_df(spark, "text string, lang string", [])
    )
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "text")]), empty_prototypes)
    ) == [(1, "und", 0.0)]
    assert collect_sorted(identify_languages(documents(spark, []), prototypes)) == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_sorted(jobs.languages(spark, sample_dir))
    assert {doc_id: held_out for doc_id, held_out, _, _ in predictions} == {
        doc_id: is_in_fold(doc_id, 3, 1) for doc_id in labels
    }
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )
