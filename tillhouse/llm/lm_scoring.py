"""Document scoring by compressibility under a language model trained on the corpus.

The model is byte-level context-tree weighting, with a word-level unigram model as a baseline. Both
are trained on counts over all training documents, and neither is broadcast or pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tillhouse.llm.arrays import (
    split_and_encode_texts,
    gather_and_concat,
    flat,
    lengths_to_offsets,
    runs,
    sum_segments,
)
from tillhouse.llm.blocks import (
    Arrays,
    ShardedVocabulary,
    finalize_blocks,
    store_blocks,
)
from tillhouse.llm.context_tree import BIT_UNIT, MAX_DEPTH, compute_code_lengths
from tillhouse.llm.rows import texts
from tillhouse.session import materialize

# Padding after each document keeps contexts from crossing document boundaries. It is not predicted.
_PAD_BYTE = b"\t"
_END_MARKER = b"\n" + _PAD_BYTE * MAX_DEPTH

_GRAMS_AT_ONCE = 1 << 20

_SCORES_SCHEMA = "learned boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"


def score_documents(
    docs: DataFrame, learn_from: Column | None = None, depth: int = MAX_DEPTH
) -> DataFrame:
    """Score every row with models trained on the rows where ``learn_from`` is true (default: all).

    Both models split text on ASCII whitespace, lowercase A-Z and append an end-of-document token.
    The byte model sees a space after each word and a single byte for the end token.

    - ``learned``: whether the row was in the training set
    - ``score``: the log10 probability of the text under contexts of up to ``depth`` bytes
    - ``bits_per_byte``: the equivalent code length per byte; high for noise and low for boilerplate
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing
    - ``n_tokens``, ``n_known``, ``train_tokens``: the number of tokens in the text, how many of those
      were seen in training, and the total number of training tokens

    A null or empty text contains only the end token, and long texts are not truncated. Rows where
    ``learn_from`` is null are excluded from training; with no training data, each byte costs 8 bits.
    Each input row is counted and yields one output row, even if its id is null or duplicated.
    """
    learned = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    scoring_fields = ["learned", "tokens", "places", "grams"]
    count_block = partial(_count_tokens_and_ngrams, depth=depth)
    blocks = store_blocks(
        texts(docs, learned=learned),
        count_block,
        [*scoring_fields, "token_counts", "gram_counts"],
    )

    token_vocab = ShardedVocabulary(blocks, "tokens", "token_counts")
    gram_vocab = ShardedVocabulary(blocks, "grams", "gram_counts")
    seen_tokens = token_vocab.totals("binary").where("count > 0")
    n_train_tokens, vocab_size = seen_tokens.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    lookups = {
        "token_totals": token_vocab.compute(lambda _, counts: pa.array(counts)),
        "gram_lengths": gram_vocab.join(
            compute_code_lengths(materialize(gram_vocab.totals("long")), depth)
        ),
    }
    score_block = partial(
        _score_block, depth=depth, smoothed_total=n_train_tokens + vocab_size + 1
    )
    scores = finalize_blocks(
        blocks, scoring_fields, lookups, score_block, _SCORES_SCHEMA
    )
    return scores.withColumn("train_tokens", lit(n_train_tokens).cast("long"))


def _count_tokens_and_ngrams(block: pa.Table, depth: int) -> Arrays:
    """Return a block's distinct tokens and n-grams, their training counts, and its texts as token indices."""
    encoded_batches = map(_encode_for_byte_model, runs(block["text"].cast(pa.binary())))
    tokens, token_indices = split_and_encode_texts(
        encoded_batches, lambda data: np.flatnonzero(data == ord(" ")) + 1
    )
    learned = block["learned"].to_numpy()

    grams = np.zeros(0, np.int64)
    gram_counts = np.zeros(0, np.uint32)
    for is_training in (True, False):
        for batch in runs(token_indices.filter(learned == is_training)):
            for _, batch_grams in _iter_ngrams(
                flat(gather_and_concat(batch, tokens))[0], depth
            ):
                batch_grams, batch_counts = np.unique(
                    batch_grams[batch_grams & 0xFF != ord(_PAD_BYTE)],
                    return_counts=True,
                )
                grams, gram_counts = _merge_counts(
                    grams,
                    gram_counts,
                    batch_grams,
                    batch_counts.astype(np.uint32) * is_training,
                )
    return {
        "learned": learned.astype(np.int8),
        "tokens": tokens,
        "places": token_indices,
        "grams": grams,
        "token_counts": np.bincount(
            flat(token_indices.filter(learned))[0], minlength=len(tokens)
        ),
        "gram_counts": gram_counts,
    }


def _encode_for_byte_model(raw: pa.Array) -> pa.Array:
    """Lowercase A-Z, normalize whitespace and append the end marker to each text."""
    return pa.array(
        (b" ".join([*text.as_py().lower().split(), _END_MARKER]) for text in raw),
        pa.large_binary(),
    )


def _merge_counts(
    keys: np.ndarray,
    counts: np.ndarray,
    other_keys: np.ndarray,
    other_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two frequency tables, each with sorted, unique keys."""
    positions = np.searchsorted(keys, other_keys)
    is_new = np.append(keys, -1)[positions] != other_keys
    counts[positions[~is_new]] += other_counts[~is_new]
    return np.insert(keys, positions[is_new], other_keys[is_new]), np.insert(
        counts, positions[is_new], other_counts[is_new]
    )


def _iter_ngrams(data: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, n-grams) batches, packing each byte and its ``depth`` preceding bytes into an integer."""
    padded = np.concatenate([np.full(7, ord(_PAD_BYTE), np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), _GRAMS_AT_ONCE):
        yield start, byte_windows[start : start + _GRAMS_AT_ONCE] & (
            (1 << 8 * (depth + 1)) - 1
        )


def _score_block(
    learned: pa.Array,
    tokens: pa.Array,
    places: pa.Array,
    grams: pa.Array,
    token_totals: pa.Array,
    gram_lengths: pa.Array,
    depth: int,
    smoothed_total: int,
) -> Iterator[Arrays]:
    # N-grams ending in padding are not indexed, so their lookup returns -1 and selects the appended zero.
    gram_index = pd.Index(grams.to_numpy())
    code_lengths = np.append(gram_lengths.to_numpy(), 0)
    is_seen = token_totals.to_numpy() > 0
    log_probs = np.log10((token_totals.to_numpy() + 1) / smoothed_total)
    for batch in runs(places):
        data, offsets = flat(gather_and_concat(batch, tokens))
        bit_units = np.zeros(len(batch), np.int64)
        for start, batch_grams in _iter_ngrams(data, depth):
            bit_units += np.diff(
                lengths_to_offsets(code_lengths[gram_index.get_indexer(batch_grams)])[
                    np.clip(offsets - start, 0, len(batch_grams))
                ]
            )
        token_indices, token_offsets = flat(batch)
        yield {
            "learned": learned[: len(batch)].cast(pa.bool_()),
            "n_tokens": np.diff(token_offsets),
            "n_known": sum_segments(is_seen[token_indices], token_offsets),
            "base_score": np.add.reduceat(log_probs[token_indices], token_offsets[:-1]),
            "score": -bit_units * BIT_UNIT * math.log10(2),
            "bits_per_byte": bit_units * BIT_UNIT / (np.diff(offsets) - MAX_DEPTH),
        }
        learned = learned[len(batch) :]
