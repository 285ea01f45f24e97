"""Market basket and co-purchase graph analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, min_by, size, struct, when

from tillhouse.functions.text import normalize_text_or_null
from tillhouse.operators import graphs
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.shop.records import current_products, valid_carts

# Minimum number of shared baskets for an edge between two products. Edges are weighted by shared basket count.
MIN_EDGE_BASKETS = 2


def build_baskets(carts: DataFrame) -> Baskets:
    """Build one basket per cart ID from the distinct products across its valid rows."""
    return Baskets.of(valid_carts(carts), "cart_id", "products.id")


def compute_pair_statistics(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute confidence in both directions and lift for pairs in at least ``min_baskets`` baskets."""
    pairs = baskets.frequent_pairs(min_baskets)
    counts = baskets.item_counts()
    for side in "ab":
        pairs = lookup(
            pairs, counts.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    confidence_ab, confidence_ba = (
        col("baskets") / col(name) for name in ("baskets_a", "baskets_b")
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets",
        confidence_ab.alias("confidence_ab"),
        confidence_ba.alias("confidence_ba"),
        (confidence_ab * baskets.count() / col("baskets_b")).alias("lift"),
    )


def find_frequent_bundles(
    baskets: Baskets, min_baskets: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(min_support * baskets.count()))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
    )


def compute_centrality(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree and PageRank score of each product in the co-purchase graph."""
    scores = graphs.page_rank(
        baskets.frequent_pairs(MIN_EDGE_BASKETS), iterations, damping
    )
    return scores.withColumnRenamed("node", "product_id")


def compare_communities_to_categories(
    baskets: Baskets, products: DataFrame
) -> DataFrame:
    """Return each product in the graph with its community, its category and the community's most common category.

    A community is identified by its lowest product ID. ``leading_share`` is the fraction of its
    products in the most common category. Categories are compared ignoring case and surrounding
    whitespace, and are not used for community detection.
    """
    categories = current_products(products, "category").withColumn(
        "category", normalize_text_or_null("category")
    )
    communities = graphs.communities(
        baskets.frequent_pairs(MIN_EDGE_BASKETS)
    ).withColumnRenamed("node", "product_id")
    members = materialize(communities.join(categories, "product_id", "left"))
    categorized_count = when(col("category").isNotNull(), col("members"))
    community_stats = (
        members.groupBy("community", "category")
        .agg(count("*").alias("members"), F.min("product_id").alias("first_product"))
        .groupBy("community")
        .agg(
            F.min("first_product").alias("community_id"),
            F.sum("members").alias("community_size"),
            min_by(
                "category",
                struct(categorized_count.isNull(), -categorized_count, "category"),
            ).alias("leading_category"),
            (F.max(categorized_count) / F.sum("members")).alias("leading_share"),
        )
    )
    return lookup(members, community_stats, "community").select(
        "product_id",
        "community_id",
        "community_size",
        "category",
        "leading_category",
        "leading_share",
    )
