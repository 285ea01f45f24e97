"""Transform validated records into rows for the typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import DecimalType

from tillhouse.functions.money import exact_total, sum_or_null_on_overflow
from tillhouse.functions.text import extract_street_name
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.shop.records import (
    PRICE_THRESHOLD,
    explode_lines,
    has_line_above_threshold,
)


def user_rows(users: DataFrame) -> DataFrame:
    """Flatten the address and extract the street name from its street line."""
    return users.select(
        col("id").alias("user_id"),
        col("firstName").alias("first_name"),
        col("lastName").alias("last_name"),
        "gender",
        "age",
        extract_street_name("address.address").alias("street"),
        "address.city",
        col("address.postalCode").alias("postal_code"),
    )


def product_rows(products: DataFrame, threshold: int = PRICE_THRESHOLD) -> DataFrame:
    """Filter to products priced strictly above the threshold."""
    return products.filter(col("price") > threshold).select(
        col("id").alias("product_id"),
        col("title").alias("name"),
        "category",
        "brand",
        "price",
    )


def cart_line_rows(
    carts: DataFrame, threshold: int = PRICE_THRESHOLD, within: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per line, including low-priced lines, for each cart id with a line above the threshold.

    ``total_cart_value`` sums only the lines above the threshold, across all records with that id. The
    ``within`` columns are retained as additional grouping keys. Most ids have a single record, whose
    total is computed within the row, so only the totals of duplicate ids are joined back. ``carts``
    is scanned twice, and totals that overflow their column become null.
    """
    keys = [*within, "cart_id"]
    price_type = _price_type(carts)
    carts = carts.select(
        *within, col("id").alias("cart_id"), col("userId").alias("user_id"), "products"
    )
    record_total = _sum_lines_above(col("products"), price_type, threshold)
    totals = (
        carts.select(*keys, record_total.alias("own_total"))
        .groupBy(*keys)
        .agg(
            sum_or_null_on_overflow(col("own_total")).alias("total"),
            count("*").alias("records"),
        )
    )
    duplicate_totals = materialize(totals.filter("records > 1 AND NOT total <=> 0"))
    is_duplicate = col("records").isNotNull()
    total = _round_to_cents(
        when(is_duplicate, col("total")).otherwise(record_total), price_type
    )
    qualifying_carts = lookup(carts, duplicate_totals, keys, "left").filter(
        is_duplicate | has_line_above_threshold(threshold)
    )
    return explode_lines(qualifying_carts.withColumn("total_cart_value", total)).select(
        *keys, "user_id", "product_id", "quantity", "price", "total_cart_value"
    )


def standalone_cart_lines(
    carts: DataFrame, threshold: int = PRICE_THRESHOLD
) -> DataFrame:
    """Like ``cart_line_rows``, but total each record independently, which avoids a shuffle."""
    qualifying_carts = carts.filter(
        has_line_above_threshold(threshold)
    ).withColumnsRenamed({"id": "cart_id", "userId": "user_id"})
    total = cart_total(col("products"), _price_type(carts), threshold)
    return explode_lines(qualifying_carts.withColumn("total_cart_value", total))


def cart_total(
    lines: Column, price_type: DecimalType, threshold: int = PRICE_THRESHOLD
) -> Column:
    """Return the rounded total of a single record's lines above the threshold, or null on overflow."""
    return _round_to_cents(_sum_lines_above(lines, price_type, threshold), price_type)


def recipe_rows(recipes: DataFrame) -> DataFrame:
    """Select the recipe columns, renaming the recipe and author ids to match the other tables."""
    return recipes.select(
        col("id").alias("recipe_id"),
        "name",
        "difficulty",
        "cuisine",
        col("userId").alias("user_id"),
    )


def _price_type(carts: DataFrame) -> DecimalType:
    return carts.schema["products"].dataType.elementType["price"].dataType


def _sum_lines_above(lines: Column, price_type: DecimalType, threshold: int) -> Column:
    return exact_total(F.filter(lines, lambda line: line.price > threshold), price_type)


def _round_to_cents(total: Column, price_type: DecimalType) -> Column:
    return F.round(total, 2).try_cast(
        DecimalType(min(38, 38 - price_type.scale + 2), 2)
    )
