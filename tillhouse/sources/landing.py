"""The landing zone: one Parquet file or directory ``<name>.parquet`` per input table.

A ``responses`` directory of API response files may be provided instead of ``api_pages.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure, get_file_system
from tillhouse.sources.pages import read_page_files

_PAGE_SCHEMA = (
    "page_id bigint, pull_id bigint, resource_type string, attempt int, page_skip bigint, "
    "http_status int, body string, fetched_at timestamp"
)
_USER_SCHEMA = (
    "id bigint, firstname string, lastname string, gender string, age bigint, "
    "address struct<address: string, city: string, postalcode: string>"
)
_PRODUCT_SCHEMA = (
    "id bigint, title string, category string, brand string, price decimal(12,2)"
)
_CART_SCHEMA = "id bigint, userid bigint, products array<struct<id: bigint, quantity: bigint, price: decimal(12,2)>>"
_CHANGE_SCHEMA = "deleted boolean, modified_at timestamp, fetched_at timestamp"

SCHEMAS = {
    "api_pages": _PAGE_SCHEMA,
    "api_pages_next": _PAGE_SCHEMA,
    "raw_records": "record_no bigint, batch_id bigint, resource_type string, payload string, fetched_at timestamp",
    "csv_uploads": "file_id bigint, csv_text string, uploaded_at timestamp",
    "spec_rules": "rule_id bigint, spec_name string, resource_type string, key_path string, check_name string",
    "users": f"record_no bigint, {_USER_SCHEMA}",
    "products": f"record_no bigint, {_PRODUCT_SCHEMA}",
    "recipes": "record_no bigint, id bigint, name string, difficulty string, cuisine string, userid bigint",
    "carts": f"record_no bigint, {_CART_SCHEMA}, created_at timestamp, fetched_at timestamp",
    "user_changes": f"change_no bigint, {_USER_SCHEMA}, {_CHANGE_SCHEMA}",
    "product_changes": f"change_no bigint, {_PRODUCT_SCHEMA}, {_CHANGE_SCHEMA}",
    "cart_changes": f"change_no bigint, {_CART_SCHEMA}, {_CHANGE_SCHEMA}",
}

# Raw text compresses so well that one input split holds enough parsing work for several cores.
RAW_TEXT_TABLES = ("api_pages", "api_pages_next", "raw_records")
CORES_PER_TEXT_SPLIT = 8


@dataclass(frozen=True)
class Landing:
    """Batch and streaming reader for input tables with their declared schemas. Plans load ``pages_table``."""

    spark: SparkSession
    folder: str
    pages_table: str = "api_pages"

    def __post_init__(self) -> None:
        configure(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read all landed rows of a table, repartitioning raw text if most cores would otherwise be idle."""
        if (
            name == "api_pages"
            and not self._holds("api_pages.parquet")
            and self._holds("responses")
        ):
            return read_page_files(self.spark, f"{self.folder}/responses")
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            name in RAW_TEXT_TABLES
            and 0 < (num_splits := df.rdd.getNumPartitions()) <= num_cores // 2
        ):
            return df.repartition(
                min(num_cores, num_splits * CORES_PER_TEXT_SPLIT), df.columns[0]
            )
        return df

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, in the order given."""
        return [self.table(name) for name in names]

    def stream(self, name: str, max_batch_bytes: int = 256 << 30) -> DataFrame:
        """Read a table as a file stream, processing any backlog in micro-batches of ``max_batch_bytes``."""
        # The default maxFileAge ignores files more than a week older than the newest one.
        options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "36500d"}
        # The braces make the path a glob, which can match a single file as well as a directory.
        path_glob = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(path_glob)
        )

    def _holds(self, name: str) -> bool:
        fs, path = get_file_system(self.spark, f"{self.folder}/{name}")
        return fs.exists(path)
