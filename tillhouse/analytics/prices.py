"""Pricing reports: thresholds, discounts and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import BUSY_KEYS, as_of_join, lookup
from tillhouse.operators.ranking import medians
from tillhouse.session import materialize
from tillhouse.shop.records import explode_lines, product_states, purchases, sold_lines

PRICE_THRESHOLDS = (0, 25, 50, 100, 250)


def compare_price_thresholds(
    carts: DataFrame, thresholds: Sequence[int] = PRICE_THRESHOLDS
) -> DataFrame:
    """Summarize the data the carts load would retain at each price threshold, evaluating all thresholds together.

    A cart ID or buyer is retained if and only if its maximum price exceeds the threshold.
    Only cart IDs shared by multiple users need to be joined back to their cart lines.
    """
    price = col("price")
    cart_stats = materialize(
        sold_lines(carts)
        .groupBy("cart_id")
        .agg(
            when(F.min("user_id") == F.max("user_id"), F.min("user_id")).alias(
                "sole_owner"
            ),
            F.max(price).alias("top_price"),
            count("*").alias("lines"),
            F.sum("quantity").alias("items"),
            array(
                *[
                    F.sum(when(price > threshold, col("amount")))
                    for threshold in thresholds
                ]
            ).alias("value_above"),
        )
    )
    shared_carts = materialize(
        cart_stats.filter("sole_owner IS NULL").select("cart_id", "top_price")
    )
    shared_cart_users = lookup(sold_lines(carts), shared_carts, "cart_id").select(
        "user_id", "top_price"
    )
    cart_users = shared_cart_users.union(
        cart_stats.select("sole_owner", "top_price").dropna()
    )
    buyer_stats = cart_users.groupBy("user_id").agg(
        F.max("top_price").alias("top_price")
    )

    def build_threshold_metrics(index: int, threshold: int) -> Column:
        def value_if_retained(col_name: str) -> Column:
            return when(col("top_price") > threshold, col(col_name))

        return struct(
            lit(threshold).alias("threshold"),
            count(value_if_retained("cart_id")).alias("cart_count"),
            sum_or_zero(value_if_retained("lines")).alias("line_count"),
            sum_or_zero(value_if_retained("items")).alias("total_items"),
            count(value_if_retained("user_id")).alias("buyers"),
            sum_or_zero(col("value_above")[index]).alias("total_value"),
        )

    metrics = array(
        *[
            build_threshold_metrics(index, threshold)
            for index, threshold in enumerate(thresholds)
        ]
    )
    combined_stats = cart_stats.unionByName(buyer_stats, allowMissingColumns=True)
    return combined_stats.agg(metrics.alias("effects")).select(inline("effects"))


def compute_discounts(
    carts: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compare prices paid with the list price in effect at purchase time, per product."""
    price = col("price")
    list_price = col("list_price")
    product_history = product_states(
        products.drop("title", "category", "brand"),
        changes.drop("title", "category", "brand"),
    )
    list_prices = product_history.select(
        "product_id",
        col("modified_at").alias("created_at"),
        when(~col("deleted") & (price > 0), price).alias("list_price"),
    )
    lines = explode_lines(purchases(carts)).select(
        "product_id", "created_at", "quantity", price
    )
    return (
        as_of_join(lines, list_prices, "product_id", "created_at", "list_price")
        .filter(list_price.isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            count_if(price < list_price).alias("discounted_lines"),
            F.sum(col("quantity") * price).alias("paid_amount"),
            F.sum(col("quantity") * list_price).alias("list_amount"),
        )
    )


def find_price_outliers(
    carts: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return lines priced above or below their product's exact median by more than a factor of ``factor``.

    Records are deduplicated by record number and content hash, which avoids shuffling entire carts.
    The medians of a fixed number of best sellers are broadcast to filter out their non-outlier lines
    map-side; only the remaining lines are joined to the medians of all products.
    """
    price = col("price")
    median = col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    carts = carts.withColumn("content", xxhash64(*carts.columns))
    median_prices = medians(
        _count_lines_by_price(carts), ["product_id"], "price", "lines"
    ).filter(col("value_count") >= min_lines)
    median_prices = materialize(
        median_prices.withColumn(
            "median_price", col("median").cast("decimal(13,3)")
        ).drop("median")
    )
    best_sellers = broadcast(
        median_prices.orderBy(desc("value_count")).limit(BUSY_KEYS)
    )
    candidates = lookup(sold_lines(carts), best_sellers, "product_id", "left").filter(
        median.isNull() | is_outlier
    )
    return (
        lookup(
            candidates.drop("value_count", "median_price"), median_prices, "product_id"
        )
        .filter(is_outlier)
        .select(
            "record_no", "content", "line_no", "cart_id", "product_id", price, median
        )
        .distinct()
        .drop("content")
    )


def _count_lines_by_price(carts: DataFrame) -> DataFrame:
    """Count ``lines`` by product and price, counting duplicate records only once."""
    dedup_keys = ["record_no", "content"]
    duplicate_counts = materialize(
        carts.groupBy(*dedup_keys).agg(count("*").alias("copies")).filter("copies > 1")
    )
    lines = lookup(sold_lines(carts), duplicate_counts, dedup_keys, "left").fillna(
        {"copies": 1}
    )
    return lines.groupBy("product_id", "price", "copies").agg(
        expr("count(*) div copies").alias("lines")
    )
