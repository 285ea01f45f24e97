"""Tests for secret scanning against plain regex searches over the full text.

All keys and numbers here are either synthetic or the standard dummy example for their format.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    compute_expected_rows,
    read_sample_rows,
)
from tillhouse.llm import jobs
from tillhouse.llm.secret_scan import (
    CHECKSUM_RULES,
    SHAPE_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_expected_spans(text):
    matches = [
        ("assign", match)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, match in matches
    ]
    return sorted(spans, key=lambda span: span["start"])


def make_crc32_token(prefix):
    body = "MadeUpForTheTest" + "x" * 14
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return (
        prefix
        + body
        + "".join(
            alphabet[zlib.crc32(body.encode()) // 62**exponent % 62]
            for exponent in range(5, -1, -1)
        )
    )


def test_keyword_prefiltered_scan_matches_full_text_search(spark):
    fragments = [
        "secret",
        "oken",
        "TOKEN",
        "toKen",
        "ſecret",
        "PassWord",
        "passwd",
        "api_key",
        "ApiKey",
        "AKIA",
        "akia",
    ]
    fragments += [*"==::  \"'\n😀é-", "abc", "ABCDEFGH", "0123456789ab", "0123456789AB"]
    rng = random.Random(4)
    rows = [
        *EDGE_CASE_ROWS,
        *((200 + n, "".join(rng.choices(fragments, k=400))) for n in range(200)),
    ]
    rows.append((500, f"{LONG_TEXT} token=abcdef {'a' * 100_000} {'A' * 100_000}"))
    expected = compute_expected_rows(rows, lambda text: (find_expected_spans(text),))
    assert {span["kind"] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_sorted(find_secrets(documents(spark, rows), SHAPE_RULES)) == expected


def test_checksum_rules_match_only_valid_checksums(spark):
    secrets = {
        "github_token": make_crc32_token("ghp_"),
        "npm_token": make_crc32_token("npm_"),
        "age_key": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "card": "Card no. 4111 1111 1111 1111",
        "iban": "IBAN: GB82 WEST 1234 5698 7654 32",
    }
    rows = [
        (n, f"😀 {secret[:-1]}7, {secret}.")
        for n, secret in enumerate(secrets.values())
    ]
    assert collect_sorted(find_secrets(documents(spark, rows), CHECKSUM_RULES)) == [
        (n, [{"kind": kind, "start": len(secret) + 4, "end": 2 * len(secret) + 4}])
        for n, (kind, secret) in enumerate(secrets.items())
    ]


def test_pattern_matches_only_at_keyword_positions(spark):
    rule = SecretRule("pin", ("pin",), r"\w+=\d{4}")
    spans_df = find_secrets(documents(spark, [(1, "tan=1234 PIN=5678")]), [rule])
    assert collect_sorted(spans_df) == [(1, [{"kind": "pin", "start": 9, "end": 17}])]


def test_redaction_merges_overlapping_secrets_and_preserves_columns(spark):
    docs = documents(
        spark,
        [(1, f"é token={'a' * 30}. and AKIA{'B' * 16}!"), (2, None), (3, "clean")],
    )
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (1, "é [SECRET] and [SECRET]!"),
        (2, None),
        (3, "clean"),
    ]


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_sorted(operator(documents(spark, []))) == []


def test_sample_counts_and_digests_match_reference(spark, sample_dir):
    def summarize_spans(text):
        spans = find_expected_spans(text)
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = [
            sum(span["kind"] == rule.kind for span in spans) for rule in SHAPE_RULES
        ]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = compute_expected_rows(read_sample_rows(sample_dir), summarize_spans)
    actual = collect_sorted(jobs.secret_spans(spark, sample_dir))
    assert any(row[-1] for row in expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        set(expected_row[-1].split(",")) - {""} <= set(row[-1].split(","))
        for expected_row, row in zip(expected, actual)
    )
