"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them elementwise (binding). A text profile is the sum of its
trigram vectors (bundling), and a language prototype is the sum of its text profiles. Each text is
assigned the language with the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    greatest,
    least,
    lit,
    posexplode,
    struct,
)

from tillhouse.llm.rows import texts, valid_utf8_text
from tillhouse.session import materialize

DIMENSIONS = 2048
UNDETERMINED_LANGUAGE = "und"

# Maximum number of prototypes per broadcast: 32 MB at the default dimensions.
LANGUAGES_AT_ONCE = 2048

# Texts are profiled in chunks of this many characters to bound memory usage.
CHUNK_CHARS = 1 << 16

_TEXTS_PER_BATCH = 128
_CHARS_PER_BATCH = 1 << 19
_TRIGRAMS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguagePrototypes:
    """A materialized ``table`` with one ``vector`` of length ``dimensions`` per ``lang``."""

    table: DataFrame
    dimensions: int


def fit_language_prototypes(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguagePrototypes:
    """Fit one prototype per language from the ``text`` of all rows with a non-null ``lang``.

    Duplicate rows are all counted. Tasks pre-aggregate, emitting one partial sum per language and batch.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("the dimensions must be a multiple of 8, and at least 64")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, row_indices in (
                batch["lang"]
                .to_pandas()
                .to_frame("lang")
                .groupby("lang")
                .indices.items()
            ):
                vector = _sum_profiles(
                    batch["text"].take(row_indices), [0] * len(row_indices), dimensions
                )[0].astype(np.int64)
                yield pa.record_batch({"lang": [lang], "vector": [vector]})

    labelled = examples.select(
        valid_utf8_text().alias("text"), col("lang").cast("string")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        sum_by_language, "lang string, vector array<long>"
    ).select("lang", posexplode("vector"))
    totals = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vector = array_sort(collect_list(struct("pos", "total")))["total"]
    return LanguagePrototypes(
        materialize(totals.groupBy("lang").agg(vector.alias("vector"))), dimensions
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and cosine similarity ``score``.

    Scores are clamped to [0, 1], and ties go to the first language by name. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if there are no prototypes. Long texts
    are not truncated. Each input row yields one output row, even if its id is null or duplicated.
    Prototypes are broadcast in pages of bounded size to avoid a shuffle.
    """
    predictions = texts(
        docs, lang_pred=lit(UNDETERMINED_LANGUAGE), score=lit(float("-inf"))
    )
    remaining = prototypes.table
    while len(page := remaining.orderBy("lang").limit(LANGUAGES_AT_ONCE).toArrow()):
        languages = page["lang"].to_pylist()
        vectors = np.stack(page["vector"].to_numpy()).astype(float)
        prototypes_broadcast = docs.sparkSession.sparkContext.broadcast(
            (languages, _normalize_vectors(vectors))
        )
        update_predictions = partial(
            _update_nearest_language,
            shared=prototypes_broadcast,
            dimensions=prototypes.dimensions,
        )
        predictions = predictions.mapInArrow(
            update_predictions,
            "doc_id long, text string, lang_pred string, score double",
        )
        if len(languages) < LANGUAGES_AT_ONCE:
            break
        predictions = materialize(predictions)
        remaining = prototypes.table.where(col("lang") > languages[-1])
    return predictions.select(
        "doc_id",
        "lang_pred",
        least(greatest("score", lit(0.0)), lit(1.0)).alias("score"),
    )


def _update_nearest_language(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Update each row's prediction if one of the broadcast prototypes scores higher."""
    languages, vectors = shared.value
    for batch in batches:
        predictions = np.array(batch["lang_pred"].to_pylist(), object)
        scores = batch["score"].to_numpy().copy()
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            text_batch = batch["text"].slice(start, _TEXTS_PER_BATCH)
            profiles = _sum_profiles(text_batch, range(len(text_batch)), dimensions)
            similarities = (_normalize_vectors(profiles) @ vectors.T).round(12)
            best_scores = similarities.max(axis=1)
            for row in np.flatnonzero(
                profiles.any(axis=1)
                & (best_scores > scores[start : start + len(text_batch)])
            ):
                predictions[start + row], scores[start + row] = (
                    languages[similarities[row].argmax()],
                    best_scores[row],
                )
        yield pa.record_batch(
            [*batch.columns[:2], pa.array(predictions, pa.string()), scores],
            batch.column_names,
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_profiles(
    text_column: pa.Array, group_ids: Sequence[int], dimensions: int
) -> np.ndarray:
    """Sum text profiles by group, where ``group_ids`` gives the output row index of each text."""
    profiles = np.zeros((max(group_ids) + 1, dimensions))
    for chunks, chunk_group_ids in _iter_chunk_batches(text_column, group_ids):
        alphabet, trigrams, weights = _extract_weighted_trigrams(chunks)
        groups, group_starts = np.unique(chunk_group_ids, return_index=True)
        weights = (
            np.add.reduceat(weights, group_starts)
            if len(groups) < len(chunk_group_ids)
            else weights
        )
        # Vectors are bit-packed, so permutation is a byte rotation and multiplication is XOR.
        digests = b"".join(
            hashlib.shake_128(letter.encode()).digest(dimensions // 8)
            for letter in alphabet
        )
        rotated = [
            np.roll(
                np.frombuffer(digests, np.uint8).reshape(len(alphabet), -1), shift, 1
            )
            for shift in (2, 1, 0)
        ]
        bit_counts = np.zeros((len(groups), dimensions), np.float32)
        for start in range(0, weights.shape[1], _TRIGRAMS_PER_BATCH):
            batch_slice = slice(start, start + _TRIGRAMS_PER_BATCH)
            trigram_vectors = np.bitwise_xor.reduce(
                [
                    vectors[indices[batch_slice]]
                    for vectors, indices in zip(rotated, trigrams)
                ]
            )
            bit_counts += weights[:, batch_slice] @ np.unpackbits(
                trigram_vectors, axis=1
            ).astype(np.float32)
        profiles[groups] += weights.sum(axis=1, keepdims=True) - 2 * bit_counts
    return profiles


def _iter_chunk_batches(
    text_column: pa.Array, group_ids: Sequence[int]
) -> Iterator[tuple[list[str], list[int]]]:
    """Yield batches of text chunks and their group ids. Chunks include one character of context on each side."""
    chunks, chunk_group_ids, batch_chars = [], [], 0
    for text, group_id in zip(text_column, group_ids):
        text = f" {text.as_py()} "
        for start in range(0, len(text) - 2, CHUNK_CHARS):
            chunks.append(text[start : start + CHUNK_CHARS + 2])
            chunk_group_ids.append(group_id)
            batch_chars += len(chunks[-1])
            if batch_chars >= _CHARS_PER_BATCH or len(chunks) == _TEXTS_PER_BATCH:
                yield chunks, chunk_group_ids
                chunks, chunk_group_ids, batch_chars = [], [], 0
    if chunks:
        yield chunks, chunk_group_ids


def _extract_weighted_trigrams(
    chunks: list[str],
) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
    """Return the alphabet, the distinct trigrams as three index arrays into it, and their weights per chunk.

    One lowercase trigram is centered on each letter. Characters other than letters and combining marks
    are treated as spaces. Weights are the square root of the count, so repeated lines do not dominate,
    rounded to integers so sums are exact in any order.
    """
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.int32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    characters = [chr(code_point) for code_point in distinct_code_points]
    normalized = [
        c.lower() if unicodedata.category(c)[0] in "LM" else " " for c in characters
    ]
    alphabet_index = np.zeros(distinct_code_points[-1] + 1, np.int64)
    is_letter = np.zeros(distinct_code_points[-1] + 1, bool)
    alphabet_index[distinct_code_points], alphabet = pd.factorize(
        np.array(normalized, object)
    )
    is_letter[distinct_code_points] = [character.isalpha() for character in characters]

    lengths = np.array([len(chunk) for chunk in chunks])
    is_center = is_letter[code_points]
    ends = np.cumsum(lengths)
    is_center[ends - 1] = is_center[ends - lengths] = False
    char_ids = alphabet_index[code_points]
    radix = len(alphabet)
    trigram_ids, trigrams = pd.factorize(
        ((char_ids[:-2] * radix + char_ids[1:-1]) * radix + char_ids[2:])[
            is_center[1:-1]
        ]
    )
    flat_indices = (
        np.repeat(np.arange(len(chunks)) * len(trigrams), lengths)[is_center]
        + trigram_ids
    )
    counts = np.bincount(flat_indices, minlength=len(chunks) * len(trigrams)).astype(
        np.float32
    )
    weights = np.rint(np.sqrt(counts)).reshape(len(chunks), len(trigrams))
    return alphabet, np.unravel_index(trigrams, (radix,) * 3), weights
