"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Two fingerprints within Hamming distance k agree in at least two of any k + 2 bit blocks. Each distinct
fingerprint is assigned to one bucket per pair of blocks, and compared only within its buckets:

- Small buckets are self-joined.
- Larger buckets are each compared in one task, which returns a spanning forest of the matching pairs.
- Oversized buckets are split again, using k + 1 blocks of the bits in which their members differ.

All three strategies find every matching pair, so the groups do not depend on the size thresholds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
)

from tillhouse.llm.rows import DOCUMENT_KEY, deduplicate_documents, select_keyed_texts
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

FINGERPRINT_BITS = 64
SEED = 42

SMALL_BUCKET = 8
CROWDED_BUCKET = 1024

# Above this Hamming distance, the blocks have too few bits to partition fingerprints effectively.
MAX_DISTANCE = 10

_SHINGLES_PER_BATCH = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's document key, 64-bit ``fingerprint``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates. Documents within Hamming distance
    ``max_distance`` share an edge. In each connected component, the document with the smallest id is
    kept and provides the component id.

    A text with fewer than ``shingle_words`` words forms one shingle. A null or empty text has
    fingerprint 0 and is matched like any other; long texts are not truncated. Each input row yields
    one output row. Null ids sort last, and different texts with the same id are distinct documents.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {MAX_DISTANCE}"
        )

    @arrow_udf("long")
    def compute_fingerprints(text_column: pa.Array) -> pa.Array:
        return pa.array(
            (
                _compute_simhash(text.as_py(), shingle_words)
                for text in text_column.cast(pa.binary())
            ),
            pa.int64(),
        )

    doc_fingerprints = materialize(
        select_keyed_texts(docs).select(
            *DOCUMENT_KEY, compute_fingerprints("text").alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    is_representative = sort_key == col("first")
    return lookup(
        doc_fingerprints,
        lookup(labelled.drop("first"), representatives, "component"),
        "fingerprint",
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per component from ``find_near_duplicate_groups``, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return deduplicate_documents(
        docs, groups.groupBy(*DOCUMENT_KEY, "kept").agg(F.count("*").alias("copies"))
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints within ``max_distance`` bits, enough to connect all such pairs."""
    fingerprint = col("fingerprint")
    bucket_size = col("size")
    bucket_keys = ["mask", "shared"]
    masks = [
        a | b
        for a, b in itertools.combinations(_split_bit_mask(-1, max_distance + 2), 2)
    ]
    members = fingerprints.select(
        fingerprint, explode(lit(masks).cast("array<long>")).alias("mask")
    )

    @arrow_udf("array<long>")
    def split_varying_bits(varying_bits: pa.Array) -> pa.Array:
        encoded = varying_bits.dictionary_encode()
        blocks = [
            _split_bit_mask(bits, max_distance + 1)
            for bits in encoded.dictionary.to_pylist()
        ]
        return pa.array(blocks, pa.list_(pa.int64())).take(encoded.indices)

    # A bucket with more than 2**k members varies in more than k bits, so every sub-block splits it.
    is_oversized = bucket_size > max(CROWDED_BUCKET, 2**max_distance)
    varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")
    levels = []
    while not levels or not members.isEmpty():
        members = members.withColumn("shared", fingerprint.bitwiseAND(col("mask")))
        buckets = (
            members.groupBy(*bucket_keys)
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(bucket_size > 1)
        )
        levels.append(materialize(lookup(members, buckets, bucket_keys)))
        oversized = (
            levels[-1]
            .filter(is_oversized)
            .withColumn("block", explode(split_varying_bits("varying")))
        )
        members = oversized.selectExpr(
            "fingerprint", "~varying | block AS mask"
        ).distinct()
    return reduce(
        DataFrame.union,
        (
            _verify_bucket_candidates(
                members.filter(~is_oversized), bucket_keys, max_distance
            )
            for members in levels
        ),
    )


def _verify_bucket_candidates(
    members: DataFrame, bucket_keys: list[str], max_distance: int
) -> DataFrame:
    """Return edges connecting the members of each bucket that are within ``max_distance`` bits."""
    small_buckets = members.filter(col("size") <= SMALL_BUCKET).select(
        *bucket_keys, "fingerprint"
    )
    a, b = col("a"), col("b")
    candidate_pairs = small_buckets.toDF(*bucket_keys, "a").join(
        small_buckets.toDF(*bucket_keys, "b"), bucket_keys
    )
    matching_pairs = candidate_pairs.filter(
        (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select(a, b)
    large_buckets = members.filter(col("size") > SMALL_BUCKET).groupBy(*bucket_keys)
    member_lists = large_buckets.agg(
        collect_list("fingerprint").alias("members")
    ).select("members")
    return matching_pairs.union(
        member_lists.mapInArrow(
            partial(_build_spanning_forests, max_distance=max_distance),
            "a long, b long",
        )
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Build a breadth-first spanning forest of each bucket's matching pairs, emitting fewer edges than members."""
    for batch in batches:
        edges = []
        for bucket in batch["members"]:
            members = bucket.values.to_numpy()
            adjacency = (
                np.bitwise_count((members[:, None] ^ members).view(np.uint64))
                <= max_distance
            )
            unvisited = adjacency.sum(axis=1) > 1
            while unvisited.any():
                frontier = np.flatnonzero(unvisited)[:1]
                while len(frontier):
                    unvisited[frontier] = False
                    neighbors = np.flatnonzero(
                        adjacency[frontier].any(axis=0) & unvisited
                    )
                    parents = frontier[
                        adjacency[np.ix_(frontier, neighbors)].argmax(axis=0)
                    ]
                    edges.append(members[np.stack([parents, neighbors])])
                    frontier = neighbors
        if edges:
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _split_bit_mask(mask: int, count: int) -> list[int]:
    """Distribute the set bits of a signed 64-bit integer round-robin across ``count`` masks."""
    bit_values = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit
        for bit in range(FINGERPRINT_BITS)
        if mask >> bit & 1
    ]
    return [sum(bit_values[start::count]) for start in range(count)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
