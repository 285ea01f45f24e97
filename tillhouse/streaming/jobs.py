"""Streaming jobs that process all available data and stop. Reruns in the same warehouse resume from checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import activity, ingest, totals


def stream_page_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode incoming pages into an append-only item table and quarantine failed responses."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_page_ingest")
    return (
        ingest.page_items(Landing(spark, data_dir).stream("api_pages"), warehouse)
        .catch_up()
        .drop("item")
    )


def stream_carts_etl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate and flatten incoming raw carts, appending line items to a table and quarantining invalid carts."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_carts_etl")
    return ingest.cart_lines(
        Landing(spark, data_dir).stream("raw_records"), warehouse
    ).catch_up()


def stream_reject_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag the days on which more than 20% of a resource's records fail validation."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_reject_alerts")
    return ingest.reject_alerts(
        Landing(spark, data_dir).stream("raw_records"), warehouse
    ).catch_up()


def stream_products_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply product changes to the products table as products cross the price threshold or are deleted."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_products_upsert")
    return ingest.current_products(Landing(spark, data_dir), warehouse).catch_up()


def stream_user_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the user summary incrementally as carts arrive, instead of rebuilding it daily."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_user_summary")
    landing = Landing(spark, data_dir)
    return totals.user_totals(
        landing.stream("carts"), landing.table("users"), warehouse
    ).catch_up()


def stream_category_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain hourly sales per category, routing carts that arrive over a day late to a separate table."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_category_windows")
    landing = Landing(spark, data_dir)
    return totals.hourly_category_sales(
        landing.stream("carts"), landing.table("products"), warehouse
    ).catch_up()


def stream_cart_dedupe(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate redelivered and refetched carts while keeping distinct carts that share an id."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_cart_dedupe")
    return (
        activity.distinct_carts(Landing(spark, data_dir).stream("carts"), warehouse)
        .catch_up()
        .drop("products")
    )


def stream_cart_edits(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join carts to their change events to find those edited or cancelled within an hour."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_cart_edits")
    landing = Landing(spark, data_dir)
    return activity.quick_edits(
        landing.stream("carts"), landing.stream("cart_changes"), warehouse
    ).catch_up()


def stream_shopping_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group each user's carts into shopping sessions that end after 30 minutes of inactivity."""
    warehouse = warehouse or Warehouse.scratch(spark, "stream_shopping_sessions")
    return activity.shopping_sessions(
        Landing(spark, data_dir).stream("carts"), warehouse
    ).catch_up()
