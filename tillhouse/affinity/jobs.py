"""Jobs for product and account affinity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.affinity import people, products
from tillhouse.operators.baskets import Baskets
from tillhouse.sources.landing import Landing


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five carts, with their confidence and lift."""
    return products.compute_pair_statistics(_load_baskets(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from carts as candidates for product bundles."""
    return products.find_frequent_bundles(_load_baskets(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return products.compute_centrality(_load_baskets(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-purchase graph and compare them with product categories."""
    return products.compare_communities_to_categories(
        _load_baskets(spark, data_dir), Landing(spark, data_dir).table("products")
    )


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a current or past address."""
    return people.group_households(
        *Landing(spark, data_dir).tables("users", "user_changes")
    )


def approx_similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar sets of purchased products."""
    return people.find_similar_shoppers(Landing(spark, data_dir).table("carts"))


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return products.build_baskets(Landing(spark, data_dir).table("carts"))
