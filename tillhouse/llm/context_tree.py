"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from counts.

Each byte is decomposed into eight binary decisions. A node represents one decision (the byte's bit
prefix) in one context (the previous 0, 1, ... bytes). It mixes its own Krichevsky-Trofimov (KT)
estimate with that of its children one byte deeper, weighted by their likelihoods on the training
text. The result depends only on the count of each n-gram (a byte with its full context), not on
the order of occurrence.

The three deepest levels are partitioned into subtrees, which are weighted in parallel. The upper
levels are broadcast. The n-grams in a subtree differ in at most three bytes, as do the nodes in the
upper levels, which bounds the size of both regardless of corpus size.

An n-gram is encoded as an integer whose lowest byte is the one to predict, with its context in the
higher bytes, nearest first. A node uses the same encoding, but its lowest byte is a 1 followed by
the bit prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

MAX_DEPTH = 5

GRAMS_PER_TASK = 250_000

# Code lengths are integer multiples of this fraction of a bit (fixed point), so sums are exact in any order.
BIT_UNIT = 2.0**-22


class _TreeLevel(NamedTuple):
    """The nodes at one depth. ``parents`` maps each entry in the level below to its parent's index in this level."""

    nodes: np.ndarray
    counts: np.ndarray
    log_probability: np.ndarray
    own_weight: np.ndarray
    parents: np.ndarray

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of ``bits`` at the given nodes, mixing their KT estimates with ``child_prob``."""
        kt_prob = (self.counts[bits, indices] + 0.5) / (
            self.counts[0, indices] + self.counts[1, indices] + 1
        )
        weight = self.own_weight[indices]
        return weight * kt_prob + (1 - weight) * child_prob


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the code length of each distinct n-gram (``shard``, ``key``, training ``count``).

    Lengths are returned as ``value``, in units of ``BIT_UNIT``. An n-gram that is only scored has
    count 0 and does not affect the model. ``ngrams`` is read three times.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 1 to {MAX_DEPTH} bytes")
    subtree_depths = range(depth, 0, -1)[:3]
    upper_depths = range(subtree_depths[-1] - 1, -1, -1)
    sc = ngrams.sparkSession.sparkContext
    tasks = max(math.ceil(ngrams.count() / GRAMS_PER_TASK), sc.defaultParallelism)
    subtree_key = shiftright(col("key").bitwiseAND(_ngram_mask(subtree_depths[-1])), 8)
    subtrees = ngrams.withColumn("task", pmod(xxhash64(subtree_key), tasks)).groupBy(
        "task"
    )

    def compute_subtree_roots(table: pa.Table) -> pa.Table:
        roots = [
            levels[-1] for _, _, levels in _iter_bit_decisions(table, subtree_depths)
        ]
        columns = ["node", "zeros", "ones", "log_probability"]
        return pa.concat_tables(
            pa.table([root.nodes, *root.counts, root.log_probability], columns)
            for root in roots
        )

    root_totals = (
        subtrees.applyInArrow(
            compute_subtree_roots,
            "node long, zeros double, ones double, log_probability double",
        )
        .groupBy(col("node").bitwiseAND(_ngram_mask(upper_depths[0])).alias("node"))
        .sum("zeros", "ones", "log_probability")
    )
    parents, *counts, child_log_prob = (
        column.to_numpy() for column in root_totals.toArrow().sort_by("node").columns
    )
    upper_bc = sc.broadcast(
        [
            tuple(level)
            for level in _build_levels(
                parents, np.stack(counts), child_log_prob, upper_depths
            )
        ]
    )

    def score_ngrams(table: pa.Table) -> pa.Table:
        lengths = np.zeros(len(table))
        upper_levels = [_TreeLevel(*level) for level in upper_bc.value]
        for nodes, bits, levels in _iter_bit_decisions(table, subtree_depths):
            subtree_prob = _mix_probabilities(levels, np.arange(len(table)), bits, 0.5)
            indices = np.searchsorted(
                upper_levels[0].nodes, nodes & _ngram_mask(upper_depths[0])
            )
            lengths -= np.log2(
                _mix_probabilities(upper_levels, indices, bits, subtree_prob)
            )
        return table.select(["shard", "key"]).append_column(
            "value", pa.array(np.rint(lengths / BIT_UNIT), pa.int32())
        )

    return subtrees.applyInArrow(score_ngrams, "shard long, key long, value int")


def _ngram_mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1


def _iter_bit_decisions(
    table: pa.Table, depths: range
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """For each of the eight bit positions, yield every n-gram's leaf node, its bit, and the subtree levels."""
    ngrams = table["key"].to_numpy()
    counts = table["count"].to_numpy()
    for bit_index in range(8):
        nodes = (ngrams & ~0xFF) | ((ngrams & 0xFF | 0x100) >> (8 - bit_index))
        bits = (ngrams >> (7 - bit_index)) & 1
        counts_by_bit = np.stack([counts * (1 - bits), counts * bits])
        yield nodes, bits, _build_levels(nodes, counts_by_bit, None, depths)


def _build_levels(
    nodes: np.ndarray, counts: np.ndarray, log_prob: np.ndarray | None, depths: range
) -> list[_TreeLevel]:
    """Build the levels at ``depths`` bottom-up from per-bit counts and log probabilities (``None`` for leaves)."""
    levels = []
    for depth in depths:
        parents, nodes = pd.factorize(nodes & _ngram_mask(depth))
        counts = np.stack([np.bincount(parents, bit_counts) for bit_counts in counts])
        log_kt = (
            _log_gamma(counts[0] + 0.5)
            + _log_gamma(counts[1] + 0.5)
            - _log_gamma(counts.sum(axis=0) + 1)
        )
        log_kt -= 2 * math.lgamma(0.5)
        if log_prob is None:
            log_prob, own_weight = log_kt, np.ones(len(nodes))
        else:
            log_sum = np.logaddexp(log_kt, np.bincount(parents, log_prob))
            log_prob = log_sum - math.log(2)
            own_weight = np.exp(log_kt - log_sum)
        levels.append(_TreeLevel(nodes, counts, log_prob, own_weight, parents))
    return levels


def _mix_probabilities(
    levels: list[_TreeLevel],
    indices: np.ndarray,
    bits: np.ndarray,
    probability: np.ndarray | float,
) -> np.ndarray:
    for level in levels:
        indices = level.parents[indices]
        probability = level.mix(indices, bits, probability)
    return probability


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, unique_values = pd.factorize(values)
    return np.array([math.lgamma(value) for value in unique_values])[codes]
