"""Jobs that estimate counts and percentiles within known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import buyers, sales
from tillhouse.incremental.progress import Progress
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and carts per category and month, to within 5%."""
    return buyers.estimate_monthly_category_reach(
        *Landing(spark, data_dir).tables("carts", "products")
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate daily, 28-day and all-time distinct buyers from stored daily sketches, to within 5%."""
    warehouse = warehouse or Warehouse.scratch(spark, "approx_rolling_buyers")
    checkpoint = Progress(Landing(spark, data_dir), warehouse, "approx_rolling_buyers")
    return buyers.estimate_rolling_buyers(
        buyers.update_daily_buyer_sketches(checkpoint)
    )


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of cart totals per week."""
    return sales.estimate_weekly_cart_percentiles(
        Landing(spark, data_dir).table("carts")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.2% of all cart lines, with estimated counts."""
    return sales.find_frequent_products(Landing(spark, data_dir).table("carts"))
