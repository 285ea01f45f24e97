"""Cart value percentiles and frequent products (heavy hitters)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, spark_partition_id

from tillhouse.functions.dates import utc_week
from tillhouse.operators.ranking import order_statistics
from tillhouse.shop.records import (
    PRICE_THRESHOLD,
    cart_value,
    has_line_above_threshold,
    purchases,
    sold_lines,
)

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Each task builds a partial sketch. They are merged in two stages so that no single task receives them all.
MERGE_GROUPS = 1_024


def estimate_weekly_cart_percentiles(carts: DataFrame) -> DataFrame:
    """Compute weekly cart counts and cart value percentiles, considering only lines above the price threshold.

    Values in cents have low cardinality, so their frequency table is small. Exact percentiles are computed from it.
    """
    week = utc_week("created_at").alias("week_start")
    value = cart_value(above=PRICE_THRESHOLD).alias("value")
    rank_funcs = {
        name: lambda count, quantile=quantile: ceil(count * quantile)
        for name, quantile in PERCENTILES.items()
    }
    cart_values = purchases(carts.filter(has_line_above_threshold())).select(
        week, value
    )
    return order_statistics(
        cart_values, ["week_start"], "value", rank_funcs
    ).withColumnRenamed("value_count", "cart_count")


def find_frequent_products(carts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product that appears in at least ``min_share`` of all lines, and none below half that share.

    A sketch with m counters has an error of at most 3.5/m of all lines, which here is below a quarter of ``min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        sold_lines(carts)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        # Group by a constant: without a grouping key, a task with no rows would fail to build an empty sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("lines").alias("all_lines"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, line_count)",
            "all_lines",
        )
        .filter(col("line_count") >= 0.75 * min_share * col("all_lines"))
    )
