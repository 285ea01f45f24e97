"""Connected components, PageRank and community detection for undirected graphs.

A graph is a DataFrame with one row per edge: two nodes and, where needed, a weight. The edges of a hub
(a high-degree node) are aggregated, salted or joined with ``lookup``, so they never all land in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup
from tillhouse.session import cached, materialize, estimate_partitions

EDGES_PER_ROW = 1_000

# A node with more edges than this is a hub. Louvain salts its incoming edges into buckets of about this size.
ARCS_PER_PART = 1_000

# Iterations within one query plan reuse a single shuffle of the graph, but longer plans are slower to optimize.
CHECKPOINT_INTERVAL = 5

# One in this many nodes is held fixed per iteration, so that neighbours do not keep swapping communities.
IDLE_NODE_MODULUS = 5

# Early stopping: a level ends after PATIENCE iterations with a combined modularity gain below MIN_GAIN.
PATIENCE = 2
MIN_GAIN = 1e-4


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each weighted edge into two directed edges from ``node`` to ``neighbour``."""
    return edges.toDF("a", "b", "weight").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "weight"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. These root nodes are omitted.

    Edges point to their smaller endpoint and are rewired until every component is a star. Path lengths
    roughly halve per iteration (Kiveris et al., Connected Components in MapReduce and Beyond).
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    edges = materialize(edges.filter(high != low).distinct())

    def with_lowest_neighbour(df: DataFrame, node_col: str) -> DataFrame:
        return lookup(
            df,
            df.groupBy(high.alias(node_col)).agg(F.min(low).alias("lowest")),
            node_col,
            "left",
        )

    while True:
        shortcut_edges = with_lowest_neighbour(edges, "low").select(
            high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
        )
        star_edges = with_lowest_neighbour(shortcut_edges, "high").select(
            when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (col("moved") | (low != lowest)).alias("moved"),
        )
        edges = materialize(
            star_edges.groupBy(high, low).agg(F.max("moved").alias("moved")),
            replacing=edges,
        )
        if edges.filter("moved").isEmpty():
            return edges.select(high.alias("node"), low.alias("component"))


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Run exactly ``steps`` iterations of weighted PageRank and return ``node``, ``neighbours`` and ``score``."""
    directed_edges, nodes = _build_edges_and_nodes(
        materialize(edges.toDF("a", "b", "weight"))
    )
    salt = pmod(xxhash64("neighbour"), ceil(col("neighbours") / EDGES_PER_ROW))
    edge = struct("neighbour", (col("weight") / col("degree")).alias("share"))
    adjacency = materialize(
        directed_edges.groupBy("node", salt)
        .agg(collect_list(edge).alias("arcs"))
        .select("node", "arcs")
    )

    uniform_score = 1 / max(nodes.count(), 1)
    scores = checkpoint = nodes.select("node", lit(uniform_score).alias("score"))
    for step in range(1, steps + 1):
        scores = (
            lookup(adjacency, scores, "node")
            .select("score", inline("arcs"))
            .groupBy(col("neighbour").alias("node"))
            .agg(
                (
                    (1 - damping) * uniform_score
                    + damping * F.sum(col("score") * col("share"))
                ).alias("score")
            )
        )
        if step % CHECKPOINT_INTERVAL == 0:
            scores = checkpoint = materialize(scores, replacing=checkpoint)
    return nodes.join(scores, "node").select("node", "neighbours", "score")


def communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``community`` using Louvain-style modularity optimization.

    In each iteration, nodes move in parallel to the neighbouring community with the highest modularity
    gain. Each subsequent level collapses communities into nodes and repeats the process. Iterations and
    levels continue until modularity stops improving.
    """
    assignments = checkpoint = None
    while True:
        checkpoint = materialize(edges.toDF("a", "b", "weight"), replacing=checkpoint)
        labels, gain = _optimize_modularity(*_build_edges_and_nodes(checkpoint))
        assignments = (
            labels
            if assignments is None
            else materialize(_relabel(assignments, "community", labels), assignments)
        )
        if gain < MIN_GAIN:
            return assignments
        relabelled = _relabel(_relabel(checkpoint, "a", labels), "b", labels)
        edges = relabelled.groupBy(least("a", "b"), greatest("a", "b")).agg(
            F.sum(col("weight").cast("double"))
        )


def _optimize_modularity(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, float]:
    """Run one Louvain level from singleton communities and return the best labels and their modularity gain.

    Edges are partitioned by neighbour once and cached; each iteration shuffles the labels to match.
    """
    total_weight, edge_count = (
        total or 1 for total in nodes.agg(F.sum("degree"), F.sum("neighbours")).first()
    )
    num_partitions = estimate_partitions(edges.sparkSession, edge_count)
    num_salts = ceil(col("neighbours") / ARCS_PER_PART).alias("parts")
    best_labels = labels = nodes.select(
        "node", "degree", num_salts, col("node").alias("community")
    )
    hubs = materialize(
        labels.filter("parts > 1").selectExpr("node AS neighbour", "parts AS hub_parts")
    )
    salt = pmod(xxhash64("node"), coalesce("hub_parts", lit(1))).alias("part")
    edges = lookup(edges.filter("node != neighbour"), hubs, "neighbour", "left")
    edges = edges.select("neighbour", salt, "node", "degree", num_salts, "weight")
    best_gain = 0.0
    best_iteration = 0
    stale_labels = None
    with cached(edges.repartition(num_partitions, "neighbour", "part")) as cached_edges:
        for iteration in itertools.count():
            # Each iteration also computes the modularity gain of its input labels.
            next_labels = materialize(
                _move_nodes(
                    cached_edges, labels, num_partitions, total_weight, iteration
                ),
                stale_labels,
            )
            gain = (
                next_labels.agg(F.sum("gain_before")).first()[0] or 0
            ) / total_weight
            if gain >= best_gain + MIN_GAIN:
                stale_labels, best_labels, best_gain, best_iteration = (
                    best_labels,
                    labels,
                    gain,
                    iteration,
                )
            elif iteration - best_iteration >= PATIENCE:
                return best_labels.select("node", "community"), best_gain
            else:
                stale_labels = labels
            labels = next_labels


def _build_edges_and_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build directed edges and nodes from materialized ``edges``, both with ``neighbours`` and weighted ``degree``."""
    directed = to_directed_edges(edges).withColumn(
        "weight", col("weight").cast("double")
    )
    nodes = materialize(
        directed.groupBy("node").agg(
            F.sum("weight").alias("degree"), count("*").alias("neighbours")
        )
    )
    return lookup(directed, nodes, "node"), nodes


def _move_nodes(
    edges: DataFrame,
    labels: DataFrame,
    num_partitions: int,
    total_weight: float,
    iteration: int,
) -> DataFrame:
    """Return each node's next community and, in ``gain_before``, its current community's gain over a singleton.

    The candidate rows of a non-hub node are co-located by a single shuffle. Those of a hub are partially
    aggregated within each partition, then combined per community.
    """
    labels = lookup(
        labels,
        labels.groupBy("community").agg(F.sum("degree").alias("volume")),
        "community",
    )
    salted_labels = labels.selectExpr(
        "node AS neighbour",
        "explode(sequence(0, parts - 1)) AS part",
        "community",
        "volume",
    )
    salted_labels = salted_labels.repartition(num_partitions, "neighbour", "part").hint(
        "shuffle_hash"
    )
    columns = ["community", "volume", "parts", "is_own", "weight", "degree", "node"]
    neighbour_communities = edges.join(salted_labels, ["neighbour", "part"]).withColumn(
        "is_own", lit(False)
    )
    current_communities = labels.withColumns({"weight": lit(0.0), "is_own": lit(True)})
    candidates = neighbour_communities.select(*columns).union(
        current_communities.select(*columns)
    )
    # Sorting makes consecutive rows nearly identical, which improves shuffle compression.
    non_hub_candidates = candidates.filter("parts = 1").sortWithinPartitions(
        "community", "weight", "degree"
    )
    groups = [
        non_hub_candidates.repartition(num_partitions, "node"),
        candidates.filter("parts > 1"),
    ]
    return DataFrame.union(
        *[_select_best_communities(group, total_weight, iteration) for group in groups]
    )


def _select_best_communities(
    candidates: DataFrame, total_weight: float, iteration: int
) -> DataFrame:
    """Select each node's highest-gain community among its current one and those it is eligible to join."""
    node, degree, community, volume, is_own = map(
        col, ("node", "degree", "community", "volume", "is_own")
    )
    can_move = lit(iteration == 0) | (
        pmod(xxhash64(node, lit(iteration)), lit(IDLE_NODE_MODULUS)) != 0
    )
    # Prevent two singletons from swapping: only the one with the lower weighted degree may join the other.
    is_larger_community = struct(volume, community) > struct(degree, node)
    gain = (
        col("weight")
        - degree * when(is_own, volume - degree).otherwise(volume) / total_weight
    )
    return (
        candidates.groupBy(node, degree, "parts", community, volume)
        .agg(F.sum("weight").alias("weight"), F.max(is_own).alias("is_own"))
        .filter(is_own | (can_move & is_larger_community))
        .groupBy(node, degree, "parts")
        .agg(
            max_by(community, struct(gain, is_own, community)).alias("community"),
            F.max(when(is_own, gain)).alias("gain_before"),
        )
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their community labels."""
    return (
        lookup(df, labels.toDF(node_col, "_label"), node_col)
        .withColumn(node_col, col("_label"))
        .drop("_label")
    )
