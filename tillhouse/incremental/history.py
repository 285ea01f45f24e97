"""Preserve history that a full overwrite would lose: product versions, daily loads and daily snapshots."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit, struct, when

from tillhouse.functions.dates import is_on_dates, utc_date
from tillhouse.incremental.merging import VERSION_COLUMNS
from tillhouse.operators.calendar import DateSpan, fill_dates
from tillhouse.operators.ranking import get_latest_records
from tillhouse.operators.running import with_range_blocks, with_running_aggregates
from tillhouse.shop import records
from tillhouse.shop.transforms import cart_line_rows

PRODUCT_FIELDS = ["title", "category", "brand", "price"]


def build_product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product version and its validity period.

    No-op changes do not create a version, and a delete only closes the current one. A single
    product's history may be too large to fit in one task.
    """
    keys = ["product_id"]
    order_cols = ["is_end", "modified_at"]
    states = records.product_states(products, changes).select(
        *keys,
        lit(False).alias("is_end"),
        "modified_at",
        when(~col("deleted"), struct(*PRODUCT_FIELDS)).alias("content"),
    )
    # Each state transition closes the previous version. A final sentinel row per product, with a
    # null timestamp, emits the version that is still open.
    sentinels = (
        products.select("id")
        .union(changes.select("id"))
        .dropna()
        .distinct()
        .toDF("product_id")
    )
    timeline = with_range_blocks(
        states.unionByName(sentinels.withColumn("is_end", lit(True)), True),
        *keys,
        *order_cols,
    )
    previous_state = {"previous": struct("modified_at", "content")}
    transitions = with_running_aggregates(
        timeline, keys, order_cols, maxima=previous_state
    ).filter("NOT content <=> previous.content")
    versions = with_running_aggregates(
        transitions,
        keys,
        order_cols,
        {"version_no": col("content").isNotNull().cast("int")},
        previous_state,
    )
    return versions.filter(col("previous.content").isNotNull()).select(
        *keys,
        col("version_no").cast("int"),
        col("previous.content.title").alias("name"),
        *[f"previous.content.{name}" for name in PRODUCT_FIELDS[1:]],
        col("previous.modified_at").alias("valid_from"),
        col("modified_at").alias("valid_to"),
    )


def compute_reload_diff(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the products that a full reload after ``changes`` would add, remove or change."""
    content = when(col("price") > records.PRICE_THRESHOLD, struct(*PRODUCT_FIELDS))
    latest_changes = get_latest_records(
        changes.filter(col("id").isNotNull()), ["id"], VERSION_COLUMNS
    )
    new_products = latest_changes.select(
        "id", when(~col("deleted").eqNullSafe(True), content).alias("new")
    )
    old_products = records.deduplicate_by_id(products).select(
        "id", content.alias("old")
    )
    old, new = col("old"), col("new")
    changed_fields = concat_ws(
        ",",
        *[
            when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(PRODUCT_FIELDS)
        ],
    )
    return (
        new_products.join(old_products, "id", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            col("id").alias("product_id"),
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_fields).alias(
                "changed_fields"
            ),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def get_lines_by_load_date(
    carts: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Return the cart lines that landed on ``dates``, with totals computed within each load date."""
    valid_carts = carts.filter(
        is_on_dates("fetched_at", dates) & records.is_valid_cart()
    )
    return cart_line_rows(
        valid_carts.withColumn("load_date", utc_date("fetched_at")),
        within=("load_date",),
    )


def build_category_snapshots(
    carts: DataFrame, products: DataFrame, date_span: DateSpan
) -> DataFrame:
    """Build the category summary as of each date in ``date_span``, using running sums in a single pass."""
    eligible_products = records.current_products(products, "category", "price").filter(
        col("category").isNotNull() & (col("price") > records.PRICE_THRESHOLD)
    )
    lines = records.sold_lines(carts.filter(records.has_line_above_threshold()))
    run_date = greatest(utc_date("fetched_at"), lit(date_span[0]).cast("date"))
    daily_sales = records.sales_by_category(
        lines.withColumn("run_date", run_date), eligible_products, "run_date"
    )
    filled_sales = fill_dates(
        daily_sales,
        eligible_products.select("category").distinct(),
        "run_date",
        date_span,
        zeros=records.SALES_COLUMNS,
    )
    cumulative_window = Window.partitionBy("category").orderBy("run_date")
    return filled_sales.select(
        "run_date",
        "category",
        *[
            F.sum(name).over(cumulative_window).alias(name)
            for name in records.SALES_COLUMNS
        ],
    )
