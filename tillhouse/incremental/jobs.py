"""Jobs that apply changes to stored tables or track their history. All are safe to rerun.

A rerun against the same warehouse processes newly landed files, regardless of the dates they contain.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_date
from tillhouse.incremental import history, tables
from tillhouse.incremental.high_water import HighWaterMarkFeed
from tillhouse.incremental.progress import (
    Progress,
    batch_by_landing_date,
    get_landing_dates,
)
from tillhouse.operators.calendar import get_date_span
from tillhouse.shop.records import is_valid_cart
from tillhouse.sources.landing import SCHEMAS, Landing
from tillhouse.storage.batch_tables import UpsertTable
from tillhouse.storage.warehouse import Warehouse


def incremental_fetch(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append cart changes above the high-water mark, store late arrivals separately, and return the run log."""
    checkpoint = _create_checkpoint(spark, data_dir, warehouse, "incremental_fetch")
    feed = HighWaterMarkFeed(checkpoint.warehouse, "cart_feed", SCHEMAS["cart_changes"])
    checkpoint.take_new("cart_changes", feed.take)
    return feed.runs()


def users_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge user changes into the users table, applying updates, inserts and deletes by id."""
    checkpoint = _create_checkpoint(spark, data_dir, warehouse, "users_upsert")
    table = tables.users_table(checkpoint.warehouse)
    checkpoint.take_new("users", lambda users, _: table.start(users))
    checkpoint.take_by_landing_time("user_changes", table.merge)
    return table.read()


def carts_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge cart changes into the cart lines table, replacing all lines and the total of each changed cart."""
    checkpoint = _create_checkpoint(spark, data_dir, warehouse, "carts_merge")
    lines_table = tables.get_cart_lines_table(checkpoint.warehouse)
    rejected_table = tables.get_rejected_cart_changes_table(checkpoint.warehouse)
    is_applicable = tables.is_applicable(is_valid_cart())

    def merge_changes(changes: DataFrame, batch_id: int) -> None:
        rejected_table.upsert(batch_id, changes.filter(~is_applicable).distinct())
        for batch_df in batch_by_landing_date(changes.filter(is_applicable)):
            lines_table.merge(batch_df)

    checkpoint.take_new(
        "carts", lambda carts, _: lines_table.start(carts.filter(is_valid_cart()))
    )
    checkpoint.take_new("cart_changes", merge_changes)
    return lines_table.read().drop("modified_at")


def user_summary_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh per-user totals as carts are edited, reassigned or deleted."""
    return tables.refresh_user_totals(
        _create_checkpoint(spark, data_dir, warehouse, "user_summary_refresh")
    )


def category_summary_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the category summary as products are added, deleted, repriced or recategorized."""
    return tables.refresh_category_totals(
        _create_checkpoint(spark, data_dir, warehouse, "category_summary_refresh")
    )


def product_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every version of each product with its validity period (SCD Type 2)."""
    warehouse = warehouse or Warehouse.scratch(spark, "product_history")
    versions = history.build_product_history(
        *Landing(spark, data_dir).tables("products", "product_changes")
    )
    return warehouse.replace_table("product_history_table", versions)


def products_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that a full reload would add, remove or change in the products table."""
    return history.compute_reload_diff(
        *Landing(spark, data_dir).tables("products", "product_changes")
    )


def carts_append_by_day(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    reload_date: str | None = None,
) -> DataFrame:
    """Load cart lines into one partition per landing date. Each partition can be reloaded independently.

    Dates present in new files are loaded in two steps: the backlog, then the latest date.
    Finally, ``reload_date`` (YYYY-MM-DD) is reloaded; it defaults to that latest date.
    """
    checkpoint = _create_checkpoint(spark, data_dir, warehouse, "carts_append_by_day")
    loaded_dates: list[datetime.date] = []

    def load_partitions(dates: list[datetime.date]) -> DataFrame:
        lines = history.get_lines_by_load_date(checkpoint.landing.table("carts"), dates)
        checkpoint.warehouse.replace_partitions("cart_lines_by_day", lines, "load_date")
        return lines

    def process_batch(carts: DataFrame, _: int) -> None:
        dates = get_landing_dates(carts)
        for date_group in filter(None, (dates[:-1], dates[-1:])):
            load_partitions(date_group)
        loaded_dates.extend(dates)

    checkpoint.take_new("carts", process_batch)
    lines = load_partitions(
        [datetime.date.fromisoformat(reload_date)]
        if reload_date
        else sorted(loaded_dates)[-1:]
    )
    return checkpoint.warehouse.dataset("cart_lines_by_day", lines.schema).select(
        *lines.columns
    )


def category_summary_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily category summary snapshots. A rerun refreshes the latest snapshot and adds new ones."""
    warehouse = warehouse or Warehouse.scratch(spark, "category_summary_history")
    carts, products = Landing(spark, data_dir).tables("carts", "products")
    schema = (
        "run_date date, category string, items_sold bigint, total_sales decimal(38,2)"
    )
    table = UpsertTable(warehouse, "category_summary_history", schema, ["run_date"])
    first_date, last_date = get_date_span(carts, utc_date("fetched_at"))
    _, last_snapshot_date = get_date_span(table.read(), "run_date")
    table.upsert(
        table.next_batch(),
        history.build_category_snapshots(
            carts, products, (last_snapshot_date or first_date, last_date)
        ),
    )
    return table.read()


def _create_checkpoint(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, job_name: str
) -> Progress:
    return Progress(
        Landing(spark, data_dir),
        warehouse or Warehouse.scratch(spark, job_name),
        job_name,
    )
