"""Tests that token counts and SentencePiece ids match the tokenizer libraries' output on unsplit text."""

from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    compute_expected_rows,
    read_sample_rows,
)
from tests.support import create_df
from tillhouse.llm import jobs, sentence_pieces
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.llm.token_counts import count_tokens

_FRAGMENTS = [*"    \n\t'sS1.▁éΣ青́  ᠎\x1c", "the", "ll", "<|endoftext|>"]
ROWS = [*EDGE_CASE_ROWS, (300, "".join(random.Random(3).choices(_FRAGMENTS, k=20_000)))]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_reference_counter(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return lambda text: (
        len(text.encode()),
        len(tokenizer.encode(text, add_special_tokens=False)),
    )


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(jobs.PIECE_MODEL)


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference_for_edge_cases(spark, small_blocks, name):
    assert collect_sorted(
        count_tokens(documents(spark, ROWS), get_tokenizer_path(name))
    ) == compute_expected_rows(ROWS, make_reference_counter(name))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, model, rows):
    docs = documents(spark, rows)
    assert collect_sorted(
        count_tokens(docs, get_tokenizer_path(jobs.COUNTING_TOKENIZER))
    ) == compute_expected_rows(rows, lambda _: (0, 0))
    assert collect_sorted(sentence_pieces.encode(docs, model)) == compute_expected_rows(
        rows, lambda _: ([],)
    )


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "joined.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="space before a word"):
        count_tokens(documents(spark, []), str(tmp_path / "joined.json"))


def test_sample_token_counts_and_over_limit_flags_match_reference(spark, sample_dir):
    expected = [
        (*row, row[2] > 2048)
        for row in compute_expected_rows(
            read_sample_rows(sample_dir),
            make_reference_counter(jobs.COUNTING_TOKENIZER),
        )
    ]
    assert collect_sorted(jobs.token_counts(spark, sample_dir)) == expected
    assert {over_limit for *_, over_limit in expected} == {True, False}


@pytest.mark.parametrize("framed", [False, True])
def test_encode_and_decode_match_sentencepiece_for_edge_cases(
    spark, small_blocks, model, framed
):
    processor = SentencePieceProcessor(model_file=model, add_bos=framed, add_eos=framed)
    result_df = sentence_pieces.decode(
        sentence_pieces.encode(documents(spark, ROWS), model, framed, framed), model
    )
    assert collect_sorted(result_df) == compute_expected_rows(
        ROWS,
        lambda text: (processor.encode(text), processor.decode(processor.encode(text))),
    )
    assert collect_sorted(result_df, "doc_id", "decoded") == compute_expected_rows(
        ROWS, lambda text: (text.replace("▁", " "),)
    )


def test_encode_respects_remove_extra_whitespaces(spark, model, tmp_path):
    # The appended protobuf field enables remove_extra_whitespaces.
    (tmp_path / "tidy.model").write_bytes(
        Path(model).read_bytes() + b"\x1a\x02\x20\x01"
    )
    processor = SentencePieceProcessor(model_file=str(tmp_path / "tidy.model"))
    assert processor.encode(" a  b ") == processor.encode("a b")
    encoded_df = sentence_pieces.encode(
        documents(spark, ROWS), str(tmp_path / "tidy.model")
    )
    assert collect_sorted(encoded_df) == compute_expected_rows(
        ROWS, lambda text: (processor.encode(text),)
    )


def test_rejects_model_with_piece_spanning_words(spark, model, tmp_path):
    # The appended protobuf field adds the piece "a▁b".
    (tmp_path / "wide.model").write_bytes(
        Path(model).read_bytes() + b"\n\x07\n\x05" + "a▁b".encode()
    )
    with pytest.raises(ValueError, match="span words"):
        sentence_pieces.encode(documents(spark, []), str(tmp_path / "wide.model"))


def test_decode_treats_null_arrays_and_null_ids_as_empty(spark, model):
    [token_id] = SentencePieceProcessor(model_file=model).encode("the")
    encoded_df = create_df(
        spark,
        "n int, ids array<int>, decoded int",
        [(1, None, 0), (2, [], 0), (3, [None, token_id, 2], 0)],
    )
    assert collect_sorted(
        sentence_pieces.decode(encoded_df, model), "n", "decoded"
    ) == [(1, ""), (2, ""), (3, "the")]


def test_sample_round_trip_digests_match_reference(spark, sample_dir, model):
    processor = SentencePieceProcessor(model_file=model, add_eos=True)

    def summarize_round_trip(text):
        ids = processor.encode(text)
        return len(ids), sha256(" ".join(map(str, ids))), sha256(processor.decode(ids))

    assert collect_sorted(
        jobs.piece_round_trip(spark, sample_dir)
    ) == compute_expected_rows(read_sample_rows(sample_dir), summarize_round_trip)
