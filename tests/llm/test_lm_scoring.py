"""Tests for context-tree weighting (CTW) against a bit-by-bit implementation of the textbook algorithm."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    generate_text,
    run_reference_query,
)
from tests.support import assert_frames_equal
from tillhouse.llm import jobs, lm_scoring
from tillhouse.llm.lm_scoring import score_documents


class ReferenceContextTree:
    """Sequential CTW model. Each node stores its bit counts and its KT, child and weighted log probabilities."""

    def __init__(self, depth, training_texts):
        self.depth, self.nodes = depth, {}
        for text in training_texts:
            for path, bit in self.decisions(text):
                self.nodes |= self.after(path, bit)

    def decisions(self, text):
        data = (
            b"\t" * self.depth
            + b"".join(word + b" " for word in (text or "").encode().lower().split())
            + b"\n"
        )
        for position in range(self.depth, len(data)):
            bits = f"{data[position]:08b}"
            for bit_index, bit in enumerate(bits):
                yield [
                    (data[position - order : position], bits[:bit_index])
                    for order in range(self.depth, -1, -1)
                ], int(bit)

    def after(self, path, bit):
        updated_nodes, log_delta = {}, None
        for node in path:
            zeros, ones, log_kt, log_children, log_weighted = self.nodes.get(
                node, (0, 0, 0.0, 0.0, 0.0)
            )
            log_kt += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            log_children = log_kt if log_delta is None else log_children + log_delta
            new_log_weighted = (
                max(log_kt, log_children)
                + math.log1p(math.exp(-abs(log_kt - log_children)))
                - math.log(2)
            )
            updated_nodes[node], log_delta = (
                zeros + 1 - bit,
                ones + bit,
                log_kt,
                log_children,
                new_log_weighted,
            ), new_log_weighted - log_weighted
        return updated_nodes

    def score(self, text):
        """Return the log10 likelihood; P(bit) is the ratio of the root's weighted probability after and before it."""
        log_likelihood = 0.0
        for path, bit in self.decisions(text):
            log_likelihood += (
                self.after(path, bit)[path[-1]][-1]
                - self.nodes.get(path[-1], [0.0])[-1]
            )
        return log_likelihood / math.log(10)


@pytest.mark.parametrize("depth", [1, 4, 5])
def test_scores_match_sequential_reference(spark, small_blocks, monkeypatch, depth):
    monkeypatch.setattr(lm_scoring, "_GRAMS_AT_ONCE", 333)
    rows = [
        *(row for row in EDGE_CASE_ROWS if row[1] is not LONG_TEXT),
        (200, generate_text(9, 600)),
    ]
    tree = ReferenceContextTree(
        depth, [text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0]
    )
    scores = collect_sorted(
        score_documents(documents(spark, rows), col("doc_id") % 2 == 0, depth),
        "doc_id",
        "score",
    )
    expected = sorted((str(doc_id), tree.score(text)) for doc_id, text in rows)
    assert sorted((str(doc_id), score) for doc_id, score in scores) == [
        (doc_id, pytest.approx(score, abs=1e-3)) for doc_id, score in expected
    ]


def test_untrained_model_scores_full_text_at_eight_bits_per_byte(spark):
    scores_df = score_documents(
        documents(spark, [(1, LONG_TEXT), (2, None)]), lit(False)
    )
    num_bytes = len(LONG_TEXT.encode()) + 2
    assert collect_sorted(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
        "score",
    ) == [
        (1, 40_001, 0, 0, 0.0, 8.0, pytest.approx(-num_bytes * math.log10(256))),
        (2, 1, 0, 0, 0.0, 8.0, pytest.approx(-math.log10(256))),
    ]


def test_unseen_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    unseen_text = generate_text(7, 200)
    rows = [
        (0, LONG_TEXT),
        (1, unseen_text),
        (2, "".join(random.Random(1).sample(unseen_text, len(unseen_text)))),
    ]
    bits_per_byte = dict(
        collect_sorted(
            score_documents(documents(spark, rows), col("doc_id") == 0),
            "doc_id",
            "bits_per_byte",
        )
    )
    assert bits_per_byte[1] < 1.1 * bits_per_byte[0] < 2 and bits_per_byte[2] > 8


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores_df = jobs.language_model_scores(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).filter("held_out")
    [(score, base_score)] = collect_sorted(
        scores_df.groupBy().sum("score", "base_score")
    )
    assert score > 0.97 * base_score


def test_empty_input_returns_no_scores(spark):
    assert collect_sorted(score_documents(documents(spark, []))) == []


def test_sample_unigram_scores_match_reference_sql(spark, sample_dir):
    expected = run_reference_query(sample_dir, "unigram_scores")
    assert_frames_equal(
        jobs.language_model_scores(spark, sample_dir).select(expected.column_names),
        expected,
    )
