"""Chart-ready datasets built from the exported summaries."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

MAX_AGE_BINS = 5


def bin_width(low: int, high: int, max_bins: int) -> int:
    """Return the smallest width in 1, 2, 5, 10, 20, 50... whose multiples cover the range in at most ``max_bins`` bins."""
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    widths = (step * 10**power for power in itertools.count() for step in (1, 2, 5))
    return next(
        width for width in widths if -(-high // width) - low // width <= max_bins
    )


def with_bins(
    df: DataFrame, column: str, output_column: str, max_bins: int
) -> DataFrame:
    """Bin an integer column, adding the lower edge as ``output_column``. A maximum on an edge falls in the bin below."""
    low, high = (bound or 0 for bound in df.agg(F.min(column), F.max(column)).first())
    value = col(column)
    if high > low:
        value = when(value == high, value - 1).otherwise(value)
    return df.withColumn(
        output_column, value - pmod(value, lit(bin_width(low, high, max_bins)))
    )


def spending_by_age_report(
    user_summary: DataFrame, max_bins: int = MAX_AGE_BINS
) -> DataFrame:
    """Return one point per user for a scatter plot of spending against items, coloured by age group."""
    points = user_summary.select(
        "user_id", "first_name", "age", "city", "total_spent", "total_items"
    )
    return with_bins(points, "age", "binned_age", max_bins)


def sales_by_category_report(category_summary: DataFrame) -> DataFrame:
    """Return one row per category for a bar chart of sales value with a line for items sold."""
    return category_summary.select("category", "total_sales", "items_sold")


def combined_report(user_summary: DataFrame, category_summary: DataFrame) -> DataFrame:
    """Union both chart datasets, with a ``report`` column identifying the source of each row."""
    metric_aliases = {"total_spent": "amount", "total_items": "item_count"}
    users = (
        spending_by_age_report(user_summary)
        .withColumnsRenamed(metric_aliases)
        .withColumn("report", lit("user"))
    )
    categories = sales_by_category_report(category_summary).toDF(
        "category", *metric_aliases.values()
    )
    return users.unionByName(
        categories.withColumn("report", lit("category")), allowMissingColumns=True
    ).select(
        "report",
        "user_id",
        "first_name",
        "age",
        "city",
        "binned_age",
        "category",
        "amount",
        "item_count",
    )
