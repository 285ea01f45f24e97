"""Recommend products using association rules mined from shopping baskets.

A product's score for a user is its share of all purchases plus the confidence of every rule linking
one of their purchased products to it. Products with no matching rule rank on popularity alone, so
the exact top N over the whole catalogue can be found without cross joining users and products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.functions.dates import utc_start_of_day, utc_date
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.calendar import get_trailing_date_span
from tillhouse.operators.graphs import to_directed_edges
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.running import with_range_blocks, with_running_aggregates
from tillhouse.session import materialize
from tillhouse.shop.records import explode_lines, purchases

# Minimum support and confidence for an association rule A -> B. Confidence is smoothed by adding a
# pseudocount to A's basket count, so that a few chance co-occurrences do not produce a strong rule.
MIN_RULE_BASKETS = 3
MIN_CONFIDENCE = 0.02
PRIOR_BASKETS = 20

# Salt each user's candidates into one bucket per this many purchased products.
PRODUCTS_PER_CHUNK = 1_000


def get_training_purchases(carts: DataFrame, held_out_days: int) -> DataFrame:
    """Return the purchases made before the last ``held_out_days`` days of the purchase history."""
    cutoff, _ = get_trailing_date_span(
        purchases(carts), utc_date("created_at"), held_out_days
    )
    return purchases(carts).filter(col("created_at") < utc_start_of_day(cutoff))


def recommend(purchases_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each user in ``purchases_df``."""
    user_products = materialize(
        explode_lines(purchases_df).select("user_id", "product_id").distinct()
    )
    product_counts = materialize(
        user_products.groupBy("user_id").agg(F.count("*").alias("size"))
    )
    ranking = _rank_by_popularity(user_products)
    rules = lookup(
        _rules(Baskets.of(purchases_df, "cart_id", "products.id")),
        ranking.drop("place"),
        "product_id",
    )
    user_products = lookup(user_products, product_counts, "user_id")
    scores = (
        lookup(user_products.withColumnRenamed("product_id", "source"), rules, "source")
        .drop("source")
        .unionByName(
            _get_popular_candidates(
                user_products, product_counts, ranking, count
            ).withColumn("confidence", lit(0.0))
        )
        .unionByName(
            user_products.withColumn("is_owned", lit(True)), allowMissingColumns=True
        )
        .withColumn(
            "part", pmod(xxhash64("product_id"), ceil(col("size") / PRODUCTS_PER_CHUNK))
        )
        .repartition("user_id", "part")
        .groupBy("user_id", "part", "product_id")
        .agg(
            (F.sum("confidence") + F.max("popularity")).alias("score"),
            F.count("is_owned").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    recommendations = top_n_per_group(
        scores, ["user_id"], [desc("score"), "product_id"], count, "pick_no"
    )
    return recommendations.select("user_id", "pick_no", "product_id", "score")


def _rank_by_popularity(user_products: DataFrame) -> DataFrame:
    """Return each product's 1-based rank by distinct buyers (``place``) and share of all purchases (``popularity``)."""
    order = [desc("count"), "product_id"]
    ranked = with_running_aggregates(
        with_range_blocks(user_products.groupBy("product_id").count(), *order),
        [],
        order,
        sums={"ahead": lit(1)},
    )
    popularity = col("count") / user_products.count()
    return materialize(
        ranked.select(
            "product_id",
            (col("ahead") + 1).alias("place"),
            popularity.alias("popularity"),
        )
    )


def _rules(baskets: Baskets) -> DataFrame:
    """Mine association rules ``source`` -> ``product_id`` with their smoothed ``confidence``."""
    pairs = to_directed_edges(baskets.frequent_pairs(MIN_RULE_BASKETS)).toDF(
        "item", "product_id", "shared"
    )
    confidence = col("shared") / (col("baskets") + PRIOR_BASKETS)
    rules = lookup(pairs, baskets.item_counts(), "item").filter(
        confidence >= MIN_CONFIDENCE
    )
    return rules.select(
        col("item").alias("source"), "product_id", confidence.alias("confidence")
    )


def _get_popular_candidates(
    user_products: DataFrame, product_counts: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each user's ``count`` most popular unpurchased products.

    Each of those ranks in the top ``count`` or at most ``count`` positions below a purchased product,
    and its rank never exceeds ``count`` plus the number of products the user has purchased.
    """
    rank = col("place")
    max_rank = col("size") + count
    purchased_ranks = (
        lookup(user_products, ranking, "product_id")
        .filter(rank < max_rank)
        .select("user_id", "size", rank)
    )
    start_ranks = product_counts.withColumn("place", lit(0)).unionByName(
        purchased_ranks
    )
    candidate_ranks = start_ranks.withColumn(
        "place", explode(sequence(rank + 1, least(rank + count, max_rank)))
    )
    return lookup(candidate_ranks.distinct(), ranking, "place").drop("place")
