"""Streams that parse, validate and write records as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, posexplode, size

from tillhouse.functions.dates import utc_date
from tillhouse.functions.json_values import with_json_fields
from tillhouse.incremental.progress import Progress
from tillhouse.incremental.tables import is_applicable, products_table
from tillhouse.plans.daily import CARTS
from tillhouse.quality.specs import with_failed_rules
from tillhouse.quality.validation import QUARANTINED, valid_records
from tillhouse.session import cached
from tillhouse.shop.records import is_valid_product
from tillhouse.shop.specs import DAILY_SPECS
from tillhouse.shop.transforms import standalone_cart_lines
from tillhouse.sources.landing import SCHEMAS, Landing
from tillhouse.sources.pages import item_columns, with_item_count, with_items
from tillhouse.storage.batch_tables import AppendTable, UpsertTable
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.stream import Stream, foreach_update_batch

# A day raises an alert if it has at least this many records and more than this percentage is rejected.
ALERT_MIN_RECORDS = 10
ALERT_PERCENT = 20


def page_items(pages: DataFrame, warehouse: Warehouse) -> Stream:
    """Append page items to a table partitioned by resource type and quarantine unparseable pages."""
    schema = "page_id bigint, item_offset bigint, pull_id bigint, resource_type string, item_id bigint, item string"
    items_table = AppendTable(warehouse, "streamed/items", schema, ["resource_type"])
    quarantine = AppendTable(warehouse, "quarantine/pages", SCHEMAS["api_pages"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        offset = (col("page_skip") + col("pos")).alias("item_offset")
        exploded = with_items(batch).select("*", posexplode("items"))
        items_table.append(
            batch_id, exploded.select("*", offset, *item_columns(col("col")))
        )
        quarantine.append(
            batch_id, with_item_count(batch).filter(col("item_count").isNull())
        )

    return Stream(
        warehouse,
        "page_items",
        pages.writeStream.foreachBatch(write_batch),
        items_table.rows,
    )


def cart_lines(records: DataFrame, warehouse: Warehouse) -> Stream:
    """Append the line items of valid raw carts to a table and quarantine invalid carts."""
    schema = f"record_no bigint, line_no int, {CARTS.table_schema}"
    lines_table = AppendTable(warehouse, "streamed/cart_lines", schema)
    quarantine = AppendTable(
        warehouse, "quarantine/carts", f"{SCHEMAS['raw_records']}, reason string"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            lines_table.append(
                batch_id, standalone_cart_lines(valid_records(batch, "record_no"))
            )
            quarantine.append(batch_id, batch.filter(col("outcome") == QUARANTINED))

    carts = records.filter(col("resource_type") == CARTS.name)
    validated = CARTS.screen(with_json_fields(carts, "payload"))
    return Stream(
        warehouse,
        "cart_lines",
        validated.writeStream.foreachBatch(write_batch),
        lines_table.rows,
    )


def reject_alerts(records: DataFrame, warehouse: Warehouse) -> Stream:
    """Maintain total and rejected record counts per resource and date, flagging high rejection rates."""
    schema = "resource_type string, fetch_date date, records bigint, rejected bigint, alert boolean"
    table = UpsertTable(
        warehouse, "streamed/reject_alerts", schema, ["resource_type", "fetch_date"]
    )
    total = col("records")
    counts = (
        with_failed_rules(records, DAILY_SPECS)
        .groupBy("resource_type", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("records"),
            count_if(size("failed_rules") > 0).alias("rejected"),
        )
        .withColumn(
            "alert",
            (total >= ALERT_MIN_RECORDS)
            & (col("rejected") * 100 > total * ALERT_PERCENT),
        )
    )
    return Stream(
        warehouse,
        "reject_alerts",
        foreach_update_batch(counts, table.upsert),
        table.read,
    )


def current_products(landing: Landing, warehouse: Warehouse) -> Stream:
    """Seed the products table with valid landed products, then merge each micro-batch of changes."""
    table = products_table(warehouse)
    checkpoint = Progress(landing, warehouse, "starting_products")
    checkpoint.take_new(
        "products", lambda products, _: table.start(products.filter(is_valid_product()))
    )
    quarantine = AppendTable(
        warehouse, "quarantine/product_changes", SCHEMAS["product_changes"]
    )
    is_valid_change = is_applicable(is_valid_product())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.filter(is_valid_change))
        quarantine.append(batch_id, batch.filter(~is_valid_change))

    writer = landing.stream("product_changes").writeStream.foreachBatch(write_batch)
    return Stream(warehouse, "current_products", writer, table.read)
