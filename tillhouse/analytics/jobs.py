"""Reporting jobs over the typed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import buyers, prices, products, sales
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse


def cart_lines_wide(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a denormalized table of cart lines with buyer and product attributes."""
    warehouse = warehouse or Warehouse.scratch(spark, "cart_lines_wide")
    lines = sales.denormalize_cart_lines(
        *Landing(spark, data_dir).tables("carts", "users", "products")
    )
    return warehouse.replace_table("cart_lines_wide_table", lines)


def category_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales to one row per category and one column per age group."""
    return sales.pivot_category_sales_by_age(
        *Landing(spark, data_dir).tables("carts", "users", "products")
    )


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, items and distinct buyers per brand, with category subtotals and a grand total."""
    return sales.compute_brand_rollup(
        *Landing(spark, data_dir).tables("carts", "products")
    )


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily sales per category with a rolling seven-day total and week-over-week change."""
    return sales.compute_daily_trend(
        *Landing(spark, data_dir).tables("carts", "products")
    )


def spend_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spending across age groups and genders, including users with no purchases."""
    return buyers.aggregate_spending_by_demographic(
        *Landing(spark, data_dir).tables("users", "carts")
    )


def top_spenders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders in each city."""
    return buyers.get_top_spenders_by_city(
        *Landing(spark, data_dir).tables("users", "carts")
    )


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(Landing(spark, data_dir).table("carts"))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and sales for buyer cohorts defined by first-purchase week."""
    return buyers.compute_weekly_cohorts(Landing(spark, data_dir).table("carts"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category, including ties."""
    return products.get_best_sellers_by_category(
        *Landing(spark, data_dir).tables("carts", "products")
    )


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with no sales in the last four weeks, including those that have never sold."""
    return products.find_unsold_products(
        *Landing(spark, data_dir).tables("products", "carts")
    )


def product_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products with their cumulative share of sales to measure sales concentration."""
    return products.compute_sales_concentration(Landing(spark, data_dir).table("carts"))


def price_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much data the carts load would retain at different price thresholds."""
    return prices.compare_price_thresholds(Landing(spark, data_dir).table("carts"))


def discount_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with the list price in effect at purchase time, per product."""
    return prices.compute_discounts(
        *Landing(spark, data_dir).tables("carts", "products", "product_changes")
    )


def line_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid cart lines whose price is an outlier relative to the product's median price."""
    return prices.find_price_outliers(Landing(spark, data_dir).table("carts"))
