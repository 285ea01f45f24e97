"""Tests for array packing and for joining blocks with the corpus vocabulary."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    compute_expected_rows,
)
from tillhouse.llm import arrays, blocks
from tillhouse.llm.arrays import split_and_encode_texts, flat, build_ragged_array, runs
from tillhouse.llm.rows import texts


@pytest.mark.parametrize(
    "values",
    [
        pa.array([], pa.int64()),
        pa.array([-(2**63), 0, 2**63 - 1]),
        pa.array([0.5, -1e300])[1:],
        pa.array([], pa.large_binary()),
        pa.array([b"cut", b"", b"\0\xff", b""], pa.large_binary())[1:],
        pa.array([[9], [], [1, -2]], pa.large_list(pa.int32()))[1:],
    ],
)
def test_pack_unpack_round_trip(values):
    assert arrays.unpack(arrays.pack(values)).equals(values)


def test_rebatch_preserves_row_order_and_flushes_after_reaching_target_size():
    sizes = [[36, 36, 36], [], [1000], [0, 0, 0, 0, 0]]
    batches = [
        pa.record_batch({"text": pa.array(["x" * size for size in batch], pa.string())})
        for batch in sizes
    ]
    rebatched_sizes = [
        [len(text) for text in batch["text"].to_pylist()]
        for batch in arrays.rebatch_by_size(batches, 200)
    ]
    assert rebatched_sizes == [[36, 36], [36, 1000], [0, 0, 0, 0], [0]]


@pytest.mark.parametrize(
    ("shard_bytes", "max_slices"), [(blocks.SHARD_BYTES, blocks.MAX_SLICES), (2_500, 3)]
)
@pytest.mark.usefixtures("small_blocks")
def test_vocabulary_lookups_return_corpus_counts_regardless_of_sharding(
    spark, monkeypatch, shard_bytes, max_slices
):
    monkeypatch.setattr(blocks, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(blocks, "MAX_SLICES", max_slices)

    def encode_block(block):
        words, word_indices = split_and_encode_texts(
            runs(block["text"]), lambda data: np.flatnonzero(data == ord(" "))
        )
        return {
            "words": words,
            "places": word_indices,
            "counts": np.bincount(flat(word_indices)[0]),
        }

    def gather_counts(places, **lookup_values):
        codes, offsets = flat(places)
        yield {
            name: build_ragged_array(values.to_numpy()[codes], offsets)
            for name, values in lookup_values.items()
        }

    split_words = re.compile(" [^ ]*|[^ ]+").findall
    counts = Counter(
        word for _, text in EDGE_CASE_ROWS for word in split_words(text or "")
    )
    blocks_df = blocks.store_blocks(
        texts(documents(spark, EDGE_CASE_ROWS)),
        encode_block,
        ["words", "places", "counts"],
    )
    vocabulary = blocks.ShardedVocabulary(blocks_df, "words", "counts")
    totals_df = vocabulary.totals("binary")
    assert blocks_df.count() > 3
    assert sorted(collect_sorted(totals_df, "key", "count")) == sorted(
        (word.encode(), count) for word, count in counts.items()
    )

    lookups = {
        "computed": vocabulary.compute(lambda _, total_counts: pa.array(total_counts)),
        "joined": vocabulary.join(
            totals_df.selectExpr("shard", "key", "count AS value")
        ),
    }
    result_df = blocks.finalize_blocks(
        blocks_df,
        ["places"],
        lookups,
        gather_counts,
        "computed array<long>, joined array<long>",
    )
    assert collect_sorted(result_df) == compute_expected_rows(
        EDGE_CASE_ROWS, lambda text: ([counts[word] for word in split_words(text)],) * 2
    )
