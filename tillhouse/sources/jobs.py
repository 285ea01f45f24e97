"""Ingestion jobs for landed API pages, JSON array files and uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.json_values import parse_json_objects
from tillhouse.plans.daily import PRODUCTS
from tillhouse.quality.validation import VALID, outcome
from tillhouse.sources import pages
from tillhouse.sources.csv_uploads import parse_uploads
from tillhouse.sources.json_files import read_json_arrays, write_json_arrays
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse


def unpack_pages(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the raw items of every completed pull, partitioned by resource and numbered in fetch order."""
    warehouse = warehouse or Warehouse.scratch(spark, "unpack_pages")
    items = pages.unpack(Landing(spark, data_dir).table("api_pages"))
    return warehouse.replace_dataset("raw_items", items, ["resource_type"])


def fetch_with_cap(
    spark: SparkSession, data_dir: str, max_limit: int = 50
) -> DataFrame:
    """Read whole pages from each pull until it reaches ``max_limit`` items; 0 means no limit."""
    return pages.unpack(Landing(spark, data_dir).table("api_pages"), max_limit).drop(
        "item"
    )


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's completion status and its counts of failed, repeated and missing requests."""
    return pages.audit_pulls(Landing(spark, data_dir).table("api_pages"))


def read_json_array_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage raw products as JSON array files and read them back into typed columns, without validation."""
    warehouse = warehouse or Warehouse.scratch(spark, "read_json_array_files")
    products = (
        Landing(spark, data_dir)
        .table("raw_records")
        .filter(col("resource_type") == PRODUCTS.name)
    )
    json_objects = parse_json_objects(products, "payload", exact_numbers=False)
    path = write_json_arrays(json_objects, "payload", warehouse, "raw/products.json")
    typed_products = read_json_arrays(
        spark, path, StructType.fromDDL(PRODUCTS.record_schema)
    )
    return typed_products.withColumnsRenamed({"id": "product_id", "title": "name"})


def csv_typed_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load uploaded product CSVs by column position; a file with any invalid record is reported and rejected."""
    warehouse = warehouse or Warehouse.scratch(spark, "csv_typed_load")
    uploads = (
        Landing(spark, data_dir).table("csv_uploads").select("file_id", "csv_text")
    )
    parsed = parse_uploads(
        uploads, "csv_text", StructType.fromDDL(PRODUCTS.table_schema)
    )
    parsed = parsed.withColumn("outcome", outcome(col("reason").isNull()))
    validated = warehouse.replace_dataset("checked/csv_uploads", parsed, ["outcome"])
    valid_products = validated.filter(col("outcome") == VALID).drop("reason", "outcome")
    return warehouse.replace_table("uploaded_products_table", valid_products)
