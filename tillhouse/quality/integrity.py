"""Integrity checks across the typed tables to find rows that the summaries silently drop or duplicate."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from tillhouse.operators.joins import lookup, with_membership_flag
from tillhouse.shop.records import (
    PRICE_THRESHOLD,
    priced_lines,
    valid_carts,
    with_cart_kept,
)

# Ingestion metadata columns, ignored when comparing row contents.
INGESTION_COLUMNS = ("record_no", "fetched_at")


def find_orphans(
    carts_df: DataFrame, users_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Find user and product ids that are referenced by any cart row but missing from their parent table."""

    def find_unmatched(
        entity_type: str, foreign_key: Column, parent_df: DataFrame
    ) -> DataFrame:
        references_df = carts_df.select(
            foreign_key.alias("missing_id"), col("id").alias("cart_id"), "fetched_at"
        )
        parent_ids_df = parent_df.select(col("id").alias("missing_id")).distinct()
        unmatched_df = lookup(
            references_df.filter(col("missing_id").isNotNull()),
            parent_ids_df,
            "missing_id",
            "anti",
        )
        return unmatched_df.withColumn("kind", lit(entity_type))

    return (
        find_unmatched("user", col("userid"), users_df)
        .unionByName(find_unmatched("product", explode("products.id"), products_df))
        .groupBy("kind", "missing_id")
        .agg(
            count("*").alias("mentions"),
            count_distinct("cart_id").alias("cart_count"),
            F.min("fetched_at").alias("first_seen"),
        )
    )


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate ids in each table, with the row count and number of distinct row versions per id."""
    duplicate_dfs = []
    for name, df in tables.items():
        content_df = df.filter(col("id").isNotNull()).drop(*INGESTION_COLUMNS)
        versions_df = content_df.groupBy(*content_df.columns).count()
        counts_df = versions_df.groupBy("id").agg(
            F.sum("count").alias("row_count"), count("*").alias("variants")
        )
        duplicate_dfs.append(
            counts_df.filter(col("row_count") > 1).select(
                lit(name).alias("resource_type"), "*"
            )
        )
    return reduce(DataFrame.unionByName, duplicate_dfs)


def reconcile_summaries(
    carts_df: DataFrame, users_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate all valid line items by which of the summaries' filters and joins they pass."""
    flagged_df = with_membership_flag(
        with_cart_kept(valid_carts(carts_df)),
        users_df.selectExpr("id AS user_id"),
        "user_known",
    )
    flag_cols = ["dear_line", "cart_kept", "user_known"]
    product_totals_df = (
        priced_lines(flagged_df)
        .withColumn("dear_line", col("price") > PRICE_THRESHOLD)
        .groupBy("product_id", *flag_cols)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("item_count"),
            F.sum("amount").alias("amount"),
        )
    )
    listed_ids_df = products_df.filter(col("price") > PRICE_THRESHOLD).select(
        col("id").alias("product_id")
    )
    return (
        with_membership_flag(product_totals_df, listed_ids_df, "product_listed")
        .groupBy(*flag_cols, "product_listed")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("line_count", "item_count", "amount")
            ]
        )
    )
