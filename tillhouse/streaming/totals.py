"""Streams that maintain running totals over incoming carts. Users and products are read once at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tillhouse.functions.dates import MICROS_PER_HOUR, utc_hour
from tillhouse.incremental.merging import TotalsTable
from tillhouse.session import materialize
from tillhouse.shop import records
from tillhouse.sources.landing import SCHEMAS
from tillhouse.storage.batch_tables import AppendTable, UpsertTable
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.stream import Stream, foreach_update_batch


def user_totals(carts: DataFrame, users: DataFrame, warehouse: Warehouse) -> Stream:
    """Maintain spend and item totals per known user. Only users with updated totals are joined and upserted."""
    schema = "user_id bigint, first_name string, total_spent decimal(38,2), total_items bigint, age bigint, city string"
    table = UpsertTable(warehouse, "streamed/user_summary", schema, ["user_id"])
    profiles = records.current_users(
        users, "firstname AS first_name", "age", "address.city"
    )
    bucketed = profiles.withColumn("bucket", table.bucket()).hint("rebalance", "bucket")
    profiles = warehouse.replace_dataset("streamed/user_profiles", bucketed, ["bucket"])
    high_price_amount = when(col("price") > records.PRICE_THRESHOLD, col("amount"))
    totals = (
        records.sold_lines(carts.filter(records.has_line_above_threshold()))
        .groupBy("user_id")
        .agg(
            F.sum(high_price_amount).alias("total_spent"),
            F.sum("quantity").alias("total_items"),
        )
    )

    def write_batch(batch_id: int, updates: DataFrame) -> None:
        pruned_profiles = profiles.filter(col("bucket").isin(table.buckets_of(updates)))
        table.upsert(batch_id, pruned_profiles.join(updates, "user_id"))

    return Stream(
        warehouse, "user_totals", foreach_update_batch(totals, write_batch), table.read
    )


def hourly_category_sales(
    carts: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    max_delay_hours: int = 24,
) -> Stream:
    """Maintain sales per purchase hour and category, routing late or undated carts to a separate table.

    Lateness is based on each cart's own ingestion time. A watermark would make it depend on the order
    in which carts arrive.
    """
    schema = "hour_start timestamp, category string, items_sold bigint, total_sales decimal(38,2)"
    table = TotalsTable(
        warehouse, "streamed/hourly_sales", schema, ["hour_start", "category"]
    )
    late_carts_table = AppendTable(warehouse, "streamed/late_carts", SCHEMAS["carts"])
    product_categories = materialize(records.current_products(products, "category"))
    is_on_time = (
        unix_micros("fetched_at") - unix_micros("created_at")
        <= max_delay_hours * MICROS_PER_HOUR
    ).eqNullSafe(True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = records.sold_lines(
            batch.filter(is_on_time).withColumn("hour_start", utc_hour("created_at"))
        )
        table.add(
            batch_id,
            records.sales_by_category(lines, product_categories, "hour_start", "left"),
        )
        late_carts_table.append(
            batch_id, batch.filter(~is_on_time & records.is_valid_cart())
        )

    return Stream(
        warehouse,
        "hourly_category_sales",
        carts.writeStream.foreachBatch(write_batch),
        table.read,
    )
