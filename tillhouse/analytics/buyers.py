"""Buyer reports. Each aggregates carts per user first, so high-volume accounts do not skew later stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    first,
    unix_micros,
)

from tillhouse.functions.dates import utc_week
from tillhouse.functions.money import MONEY_TYPE, sum_or_zero
from tillhouse.functions.text import normalize_text, normalize_text_or_null
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import medians, top_n_per_group, with_quantile_scores
from tillhouse.session import materialize
from tillhouse.shop.records import (
    current_users,
    priced_lines,
    purchases,
    spending_per_user,
)


def aggregate_spending_by_demographic(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Aggregate user and buyer counts, totals and median spend per buyer by ten-year age group and gender."""
    group_cols = ["age_group", "gender"]
    age = col("age")
    demographics = current_users(users, "age", "gender").filter(age > 0)
    demographics = demographics.select(
        "user_id",
        (age - age % 10).alias("age_group"),
        normalize_text("gender").alias("gender"),
    )
    spending = materialize(
        demographics.join(spending_per_user(carts), "user_id", "left").drop("user_id")
    )
    totals = spending.groupBy(*group_cols).agg(
        count("*").alias("user_count"),
        count("total_amount").alias("buyers"),
        sum_or_zero("total_items").alias("total_items"),
        sum_or_zero("total_amount").alias("total_amount"),
    )
    median_spend = medians(spending, group_cols, "total_amount").selectExpr(
        *group_cols, "double(median) AS median_amount"
    )
    return lookup(totals, median_spend, group_cols, "left")


def get_top_spenders_by_city(
    users: DataFrame, carts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` spenders per city, ignoring case and surrounding whitespace in city names."""
    user_cities = current_users(users, "firstname AS first_name", "address.city")
    user_cities = user_cities.withColumn("city", normalize_text_or_null("city")).dropna(
        subset="city"
    )
    spenders = user_cities.join(spending_per_user(carts), "user_id")
    top_spenders = top_n_per_group(
        spenders, ["city"], [desc("total_amount"), "user_id"], top_n, "city_rank"
    )
    return top_spenders.select(
        "city", "city_rank", "user_id", "first_name", "total_amount"
    )


def compute_rfm_scores(carts: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to ``num_quantiles`` against all buyers."""
    buyers = (
        priced_lines(purchases(carts))
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("last_cart_at"),
            count_distinct("cart_id").alias("cart_count"),
            F.sum("amount").alias("total_amount"),
        )
    )
    metrics = {
        "recency_score": unix_micros("last_cart_at").cast(MONEY_TYPE),
        "frequency_score": col("cart_count").cast(MONEY_TYPE),
        "money_score": col("total_amount"),
    }
    return with_quantile_scores(materialize(buyers), metrics, num_quantiles)


def compute_weekly_cohorts(carts: DataFrame) -> DataFrame:
    """Compute buyer counts, sales and retention by first-purchase week and weeks since first purchase.

    Both windows have at most one row per week in each partition, so the date range bounds their size.
    """
    by_user_week = priced_lines(purchases(carts)).groupBy(
        "user_id", utc_week("created_at").alias("week")
    )
    cohort_size = first("buyers").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        by_user_week.agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("buyers"), F.sum("amount").alias("total_amount"))
        .withColumn("retention", col("buyers") / cohort_size)
    )
