"""Exact deduplication using polynomial fingerprints, verified byte for byte.

A text's fingerprint is the sum of ``byte * base ** position`` modulo a prime. Multiplying a chunk's
local sum by ``base ** (chunk offset)`` gives its partial hash, so the chunks of a very large document
can be hashed by different tasks and summed. Documents with equal fingerprints are then compared chunk
by chunk, so a hash collision costs time but never merges different texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length, struct

from tillhouse.llm.arrays import flat, lengths_to_offsets, build_ragged_array
from tillhouse.llm.rows import (
    DOCUMENT_KEY,
    broadcast_if_small,
    deduplicate_documents,
    select_keyed_texts,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

CHUNK_BYTES = 1 << 16

# With 31-bit primes, the sum over a chunk of this size still fits in 64 bits.
MAX_CHUNK_BYTES = 1 << 24

# (base, prime modulus) pairs.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_011, 2_147_483_629))

Polynomials = Sequence[tuple[int, int]]


def find_exact_duplicate_groups(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return one row per document key, with ``copies``, ``keep_id``, ``group_size`` and ``kept``.

    Among documents with identical text, the one with the largest id is the group leader and is ``kept``.
    Its id is ``keep_id``, and ``group_size`` counts the group's rows. Texts are not normalised in any way.

    A null text is treated as empty, and long texts are compared in full. Rows with the same id and
    text are ``copies`` of one document. A null id sorts lowest, and different texts with the same id
    are separate documents.
    """
    docs = select_keyed_texts(docs)
    pending = materialize(compute_fingerprints(docs, chunk_bytes, polynomials))
    verified = []
    while True:
        leaders = pending.groupBy("fingerprint").agg(
            F.max(struct(*DOCUMENT_KEY)).alias("leader"),
            (F.count("*") > 1).alias("is_shared"),
        )
        candidates = materialize(lookup(pending, leaders, "fingerprint"))
        collisions = materialize(
            _find_hash_collisions(docs, candidates.filter("is_shared"), chunk_bytes)
        )
        if collisions.isEmpty():
            break
        verified.append(lookup(candidates, collisions, DOCUMENT_KEY, "left_anti"))
        pending = lookup(candidates, collisions, DOCUMENT_KEY, "left_semi").select(
            pending.columns
        )

    members = reduce(DataFrame.union, verified, candidates).select(
        *DOCUMENT_KEY, "copies", "leader"
    )
    group_sizes = members.groupBy("leader").agg(F.sum("copies").alias("group_size"))
    is_leader = struct(*DOCUMENT_KEY) == col("leader")
    return lookup(members, group_sizes, "leader").select(
        *DOCUMENT_KEY,
        "copies",
        col("leader.doc_id").alias("keep_id"),
        "group_size",
        is_leader.alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep one row per group found by ``find_exact_duplicate_groups``, preserving all columns."""
    return deduplicate_documents(docs, find_exact_duplicate_groups(docs, chunk_bytes))


def compute_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return one row per document key, with its ``copies`` and a ``fingerprint`` that is independent of chunk size.

    The fingerprint is the text's byte length followed by one residue per polynomial. The first chunk is
    hashed map-side. Only the remaining chunks of long texts are shuffled, to be hashed in parallel.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"a chunk must have from 1 to {MAX_CHUNK_BYTES} bytes")
    hash_fn = partial(_hash_chunks, chunk_bytes=chunk_bytes, polynomials=polynomials)
    schema = "doc_id long, text_key long, length int, start long, chunk binary, shares array<long>"
    chunks = (
        select_keyed_texts(docs)
        .withColumn("length", octet_length("text"))
        .mapInArrow(
            lambda batches: hash_fn(
                _split_into_chunks(batches, chunk_bytes), first_only=True
            ),
            schema,
        )
    )
    shuffled_chunks = chunks.groupBy(chunks.columns).agg(F.count("*").alias("copies"))
    residues = [
        F.sum(col("shares")[index]) % prime
        for index, (_, prime) in enumerate(polynomials)
    ]
    return (
        shuffled_chunks.mapInArrow(
            partial(hash_fn, first_only=False), f"{schema}, copies long"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("copies").alias("copies"),
            array(F.max("length"), *residues).alias("fingerprint"),
        )
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of documents with a chunk that differs from their group leader's at the same offset."""
    candidate_docs = lookup(
        docs,
        broadcast_if_small(candidates.select(*DOCUMENT_KEY, "leader")),
        DOCUMENT_KEY,
    )
    schema = "doc_id long, text_key long, leader struct<doc_id: long, text_key: long>, start long, chunk binary"
    chunks = materialize(
        candidate_docs.mapInArrow(
            partial(_split_into_chunks, chunk_bytes=chunk_bytes), schema
        )
    )
    is_leader = struct(*DOCUMENT_KEY) == col("leader")
    leader_chunks = (
        chunks.filter(is_leader)
        .select("leader", "start", col("chunk").alias("original"))
        .distinct()
    )
    chunk_pairs = lookup(chunks.filter(~is_leader), leader_chunks, ["leader", "start"])
    return chunk_pairs.filter("chunk != original").select(*DOCUMENT_KEY).distinct()


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into one row per ``chunk``, with its ``start`` offset. An empty text yields one empty chunk."""
    for batch in batches:
        data, offsets = flat(batch["text"])
        chunk_counts = np.maximum(-(-np.diff(offsets) // chunk_bytes), 1)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = (
            np.arange(len(row_indices)) - lengths_to_offsets(chunk_counts)[row_indices]
        ) * chunk_bytes
        chunks = build_ragged_array(
            data, np.append(offsets[row_indices] + starts, len(data))
        ).cast(pa.binary())
        rows = batch.drop_columns("text").take(row_indices)
        yield rows.append_column("start", pa.array(starts)).append_column(
            "chunk", chunks
        )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch],
    chunk_bytes: int,
    polynomials: Polynomials,
    first_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace chunks with their partial hashes (``shares``): first chunks if ``first_only``, otherwise the rest."""
    powers = [
        _compute_modular_powers(base, prime, chunk_bytes) for base, prime in polynomials
    ]

    def compute_partial_hashes(chunk: pa.BinaryScalar, start: int) -> list[int]:
        data = np.frombuffer(chunk.as_buffer(), np.uint8).astype(np.int64)
        sums = (int(data @ base_powers[: len(data)]) for base_powers in powers)
        return [
            chunk_sum * pow(base, start, prime) % prime
            for chunk_sum, (base, prime) in zip(sums, polynomials)
        ]

    for batch in batches:
        partial_hashes = (
            [None] * len(batch) if first_only else batch["shares"].to_pylist()
        )
        for row, (start, chunk) in enumerate(
            zip(batch["start"].to_pylist(), batch["chunk"])
        ):
            if (start == 0) == first_only:
                partial_hashes[row] = compute_partial_hashes(chunk, start)
        unhashed_rows = pa.array(
            [
                row if hashes is None else None
                for row, hashes in enumerate(partial_hashes)
            ],
            pa.int64(),
        )
        updates = {
            "chunk": batch["chunk"].take(unhashed_rows),
            "shares": pa.array(partial_hashes, pa.list_(pa.int64())),
        }
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | updates)


def _compute_modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers
