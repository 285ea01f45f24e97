"""Summary aggregations over the typed tables.

Cart lines are pre-aggregated before joins, so a hot user or product key contributes only one row.
Amounts that overflow their column become null, so that a single record cannot fail the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.money import exact_amount, sum_or_null_on_overflow, sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.shop.records import PRICE_THRESHOLD, SALES_COLUMNS

# Minimum total spend for a buyer to count as a big spender.
BIG_SPENDER_THRESHOLD = 10_000

# Buyers and their spending per city. A user with duplicate rows in a city is counted once for that city.
CITY_SUMMARY_SQL = """
    SELECT city, count(*) AS buyers, count_if(total_spent >= :big_spending) AS big_spenders,
           sum(total_items) AS total_items, sum(total_spent) AS total_spent
    FROM (SELECT DISTINCT city, user_id, total_items, total_spent FROM user_summary_table)
    GROUP BY city
"""


def summarize_users(users_table: DataFrame, carts_table: DataFrame) -> DataFrame:
    """Return spending and item totals for each user row with matching cart lines.

    ``total_spent`` sums each cart's total once, so it excludes the low-priced lines that
    ``total_items`` includes.
    """
    cart_totals = carts_table.groupBy("user_id", "cart_id").agg(
        F.max("total_cart_value").alias("spent"), *_sums(items=col("quantity"))
    )
    user_totals = cart_totals.groupBy("user_id").agg(
        *_sums(total_spent=col("spent"), total_items=col("items"))
    )
    return users_table.join(user_totals, "user_id").select(
        "user_id", "first_name", "total_spent", "total_items", "age", "city"
    )


def summarize_categories(
    products_table: DataFrame, carts_table: DataFrame
) -> DataFrame:
    """Aggregate items and sales per category at the prices paid, with zeros for categories without sales.

    A line is counted once per matching product row. The null category always has zero totals.
    """
    lines = carts_table.withColumn("amount", exact_amount(carts_table))
    product_totals = lines.groupBy("product_id").agg(
        *_sums(items_sold=col("quantity"), total_sales=col("amount"))
    )
    is_categorized_sale = col("category").isNotNull() & col("is_sold")
    return (
        products_table.join(
            product_totals.withColumn("is_sold", lit(True)), "product_id", "left"
        )
        .groupBy("category")
        .agg(
            *_sums(
                **{
                    name: when(is_categorized_sale, col(name)).otherwise(0)
                    for name in SALES_COLUMNS
                }
            )
        )
    )


def summarize_cuisines(recipes_table: DataFrame, carts_table: DataFrame) -> DataFrame:
    """Return the recipe count, author count and author spending on high-priced lines for each cuisine."""
    spending = (
        carts_table.filter(col("price") > PRICE_THRESHOLD)
        .groupBy("user_id")
        .agg(F.sum(exact_amount(carts_table)).alias("spent"))
    )
    authors = lookup(
        recipes_table.select("cuisine", "user_id").distinct(),
        spending,
        "user_id",
        "left",
    )
    recipes = recipes_table.select("cuisine", "recipe_id").distinct()
    return (
        recipes.unionByName(authors, allowMissingColumns=True)
        .groupBy("cuisine")
        .agg(
            count("recipe_id").alias("recipe_count"),
            count("user_id").alias("authors"),
            sum_or_zero("spent").alias("author_spent"),
        )
    )


def _sums(**amounts: Column) -> list[Column]:
    return [
        sum_or_null_on_overflow(amount).alias(name) for name, amount in amounts.items()
    ]
