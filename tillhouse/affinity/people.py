"""Link accounts by shared addresses or similar purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from tillhouse.functions.text import normalize_text
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.session import materialize
from tillhouse.shop.records import sold_lines


def group_households(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each user's household ID and size, linking users transitively by shared addresses.

    Households and addresses are both identified by their lowest user ID, so even a heavily shared
    address such as a parcel depot needs no pairwise join of users. Only users with multiple
    addresses connect those addresses, and only these edges enter the graph.
    """
    address_line = normalize_text("address.address")
    postal_code = normalize_text("address.postalcode")
    address = when(
        (address_line != "") & (postal_code != ""),
        struct(address_line.alias("line"), postal_code.alias("code")),
    )
    user_versions = (
        users.select("id", "address")
        .unionByName(changes.select("id", "address"))
        .dropna(subset="id")
    )
    user_addresses = user_versions.select(
        col("id").alias("user_id"), address.alias("address")
    )
    address_nodes = (
        user_addresses.dropna()
        .groupBy("address")
        .agg(F.min("user_id").alias("first_resident"))
    )
    user_links = materialize(
        lookup(user_addresses, address_nodes, "address", "left").select(
            "user_id", coalesce("first_resident", "user_id").alias("first_resident")
        )
    )
    user_nodes = materialize(
        user_links.groupBy("user_id").agg(F.min("first_resident").alias("node"))
    )
    components = connected_components(
        lookup(user_links, user_nodes, "user_id").select("first_resident", "node")
    )
    members = lookup(user_nodes, components, "node", "left").select(
        "user_id", coalesce("component", "node").alias("household_id")
    )
    household_sizes = members.groupBy("household_id").agg(
        count("*").alias("household_size")
    )
    return lookup(members, household_sizes, "household_id")


def find_similar_shoppers(
    carts: DataFrame, threshold: float = 0.6, min_products: int = 5
) -> DataFrame:
    """Find user pairs whose purchased products have a Jaccard similarity of at least ``threshold``.

    Only users with at least ``min_products`` distinct products are compared.
    """
    pairs = find_similar_sets(
        sold_lines(carts).select("user_id", "product_id"), threshold, min_products
    )
    return pairs.toDF("user_a", "user_b", "shared_products", "similarity")
