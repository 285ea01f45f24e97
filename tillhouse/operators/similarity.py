"""Set similarity join that uses prefix filtering to avoid comparing all pairs.

Two similar sets must share one of their rarest items (Xiao et al., Efficient Similarity Joins for
Near Duplicate Detection), so frequent items generate no candidates. No set is collected into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_in_tiles, lookup
from tillhouse.operators.running import with_range_blocks, with_running_aggregates
from tillhouse.session import materialize

# Each item flips one bit of its set's bitmap, so Hamming distance is a lower bound on the number of differing items.
_BITMAP = [f"bits_{word}" for word in range(4)]
_ROUNDING_MARGIN = 1e-9


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` has two columns: an owner and an item. The result has pairs ``owner_a < owner_b`` with
    their exact ``shared`` item count and ``similarity``. There are no false negatives. An item that
    appears in the prefix of many sets is salted into tiles, which are joined in parallel.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members.toDF("owner", "item").dropna().distinct())
    owners = materialize(
        _with_representatives(
            _compute_set_signatures(members).filter(col("size") >= min_size)
        )
    )
    distinct_sets = owners.filter("owner = stand_in")
    set_items = lookup(members, distinct_sets.select("owner", "size"), "owner")
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    partitioned_items = with_range_blocks(
        lookup(set_items, frequencies, "item"), "owner", "frequency", "item"
    )

    candidates = _find_candidate_pairs(
        partitioned_items, distinct_sets, threshold - _ROUNDING_MARGIN
    )
    candidate_items = lookup(members.toDF("owner_a", "item"), candidates, "owner_a")
    verified_pairs = (
        candidate_items.join(members.toDF("owner_b", "item"), ["owner_b", "item"])
        .groupBy("owner_a", "owner_b", "sizes")
        .agg(count("*").alias("shared"))
        .select(
            "owner_a",
            "owner_b",
            "shared",
            expr("shared / (sizes - shared)").alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )
    identical_pairs = distinct_sets.filter("copies > 1").select(
        "owner", "owner", "size", lit(1.0)
    )
    return _expand_to_owner_pairs(verified_pairs.union(identical_pairs), owners)


def _compute_set_signatures(members: DataFrame) -> DataFrame:
    """Compute the ``size``, bitmap and 128-bit ``digest`` of each owner's set."""
    bit_index = pmod(xxhash64("item"), lit(64 * len(_BITMAP))).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    word_index = floor(bit_index / 64)
    words = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP)
    ]
    digest = array(*[bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)])
    return members.groupBy("owner").agg(
        count("*").alias("size"), digest.alias("digest"), *words
    )


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Add a representative owner (``stand_in``) and a ``copies`` count so identical sets are searched only once."""
    representatives = signatures.groupBy("digest").agg(
        F.min("owner").alias("stand_in"), count("*").alias("copies")
    )
    return lookup(signatures, representatives, "digest").drop("digest")


def _find_candidate_pairs(
    partitioned_items: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs that share a prefix item and pass the size and bitmap filters."""
    min_overlap_ratio = threshold / (1 + threshold)
    size = col("size")
    remaining = col("remaining")
    ranked = with_running_aggregates(
        partitioned_items, ["owner"], ["frequency", "item"], sums={"rarer": lit(1)}
    )
    prefixes = ranked.select(
        "owner", "item", size, (size - col("rarer")).alias("remaining")
    )
    prefixes = materialize(
        lookup(
            prefixes.filter(remaining >= size * threshold),
            signatures.select("owner", *_BITMAP),
            "owner",
        )
    )

    def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in df.columns if name != "item"}
        )

    total_size = col("size_a") + col("size_b")
    hamming_distance = sum(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b"))) for name in _BITMAP
    )
    max_overlap = least(
        "remaining_a", "remaining_b", (total_size - hamming_distance) / 2
    )
    index_prefixes = suffix_columns(
        prefixes.filter(remaining >= 2 * size * min_overlap_ratio), "a"
    )
    return (
        join_in_tiles(suffix_columns(prefixes, "b"), index_prefixes, "item")
        .filter("size_a < size_b OR size_a = size_b AND owner_a < owner_b")
        .filter(max_overlap >= total_size * min_overlap_ratio)
        .select("owner_a", "owner_b", total_size.alias("sizes"))
        .distinct()
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand each pair of representatives into all the owner pairs that it represents."""
    pairs = pairs.withColumns(
        {"stand_in_a": col("owner_a"), "stand_in_b": col("owner_b")}
    )
    if not owners.filter("copies > 1").isEmpty():
        for side in "ab":
            mapping = owners.select(
                col("stand_in").alias(f"stand_in_{side}"),
                col("owner").alias(f"owner_{side}"),
            )
            pairs = join_in_tiles(
                pairs.drop(f"owner_{side}"), mapping, f"stand_in_{side}"
            )
    return pairs.filter("stand_in_a != stand_in_b OR owner_a < owner_b").select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "similarity",
    )
