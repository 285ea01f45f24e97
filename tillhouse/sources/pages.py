"""Extract items from the landed responses of a paginated API.

A pull is one pass through a resource's pages. A page is valid if its status is 200 and its body is a
JSON object with an array under the resource's name. Valid pages at the same offset are deduplicated
by keeping the latest, and a pull ends at its first empty page.

Each page is parsed once and materialized, and these rules are evaluated on its metadata columns. Items
are shuffled at most once, by the unique ``page_id``, so a very long pull does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.functions.json_typing import as_long
from tillhouse.functions.json_values import get_field, to_json_text, with_json_fields
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import materialize

PULL_KEYS = ["pull_id", "resource_type"]
PARSED_SCHEMA = (
    "page_id bigint, pull_id bigint, resource_type string, attempt int, page_skip bigint, item_count int, "
    "items array<variant>"
)
OFFSETS_PER_BLOCK = 1_000_000


def read_page_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read responses saved as ``<base_dir>/<resource>/<pull id>/<offset>.json`` into the landed page schema."""
    files = spark.read.format("binaryFile").load(
        base_dir, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # Filters on columns derived from the file path prune files without opening them.
    path = col("_metadata.file_path")
    resource, pull_id, offset = (
        regexp_extract(path, r"([^/]+)/(\d+)/(\d+)\.json$", group)
        for group in (1, 2, 3)
    )
    return files.select(
        xxhash64(path).alias("page_id"),
        pull_id.cast("bigint").alias("pull_id"),
        resource.alias("resource_type"),
        lit(1).alias("attempt"),
        offset.cast("bigint").alias("page_skip"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
        col("modificationTime").alias("fetched_at"),
    )


def with_items(pages: DataFrame) -> DataFrame:
    """Add ``items``: the page's array of JSON values, or null for an invalid page."""
    return _with_array(pages, "items", "array<variant>", exact_numbers=True)


def with_item_count(pages: DataFrame) -> DataFrame:
    """Add ``item_count`` (null for an invalid page) without extracting the items."""
    parsed = _with_array(pages, "item_count", "array<boolean>", exact_numbers=False)
    return parsed.withColumn("item_count", array_size("item_count"))


def item_columns(item: Column) -> list[Column]:
    """Return the columns ``item_id`` (null unless the ID is a 64-bit integer) and ``item`` (the JSON text)."""
    return [
        as_long(try_variant_get(item, "$.id", "variant")).alias("item_id"),
        to_json_text(item).alias("item"),
    ]


def parse(pages: DataFrame) -> DataFrame:
    """Parse pages into ``PARSED_SCHEMA``, dropping invalid ones."""
    valid_pages = (
        with_items(pages)
        .filter(col("items").isNotNull())
        .withColumn("item_count", size("items"))
    )
    return valid_pages.select(StructType.fromDDL(PARSED_SCHEMA).names)


def find_skipped_pages(parsed: DataFrame) -> DataFrame:
    """Return the ``page_id`` of each non-empty page that is superseded, past its pull's end or in an incomplete pull."""
    end_offsets = (
        _offsets(parsed)
        .filter("item_count = 0")
        .groupBy(*PULL_KEYS)
        .agg(F.min("page_skip").alias("end"))
    )
    latest_ids = parsed.groupBy(*PULL_KEYS, "page_skip").agg(
        F.max("page_id").alias("last_id")
    )
    joined = lookup(
        lookup(parsed.filter("item_count > 0"), latest_ids, [*PULL_KEYS, "page_skip"]),
        end_offsets,
        PULL_KEYS,
        "left",
    )
    return joined.filter("page_id < last_id OR end IS NULL OR page_skip > end").select(
        "page_id"
    )


def compute_item_offsets(parsed: DataFrame, max_items: int = 0) -> DataFrame:
    """Return the ``page_id`` and item offset within the pull (``items_before``) of each page that ``unpack`` uses."""
    if max_items < 0:
        raise ValueError("max_items must be 0, for no limit, or positive")
    offsets = materialize(_offsets(parsed))
    is_complete = F.min("item_count") == 0
    selected_pages = _get_pages_until_empty(offsets).filter(col("item_count") > 0)
    if max_items:
        is_complete |= F.sum("item_count") >= max_items
        selected_pages = selected_pages.filter(col("items_before") < max_items)
    complete_pulls = (
        offsets.groupBy(*PULL_KEYS).agg(is_complete.alias("ends")).filter("ends")
    )
    return lookup(selected_pages, complete_pulls, PULL_KEYS, "semi").select(
        "page_id", "items_before"
    )


def unpack(pages: DataFrame, max_items: int = 0) -> DataFrame:
    """Explode each complete pull into one row per item, numbered from 1 in fetch order.

    If ``max_items`` is positive, a pull also ends with the page on which it reaches that many items.
    An incomplete pull yields no rows, since part of its data is missing.
    """
    parsed = materialize(parse(pages))
    selected_pages = parsed.join(compute_item_offsets(parsed, max_items), "page_id")
    items = selected_pages.select(*PULL_KEYS, "items_before", posexplode("items"))
    item_no = col("items_before") + col("pos") + 1
    return items.select(*PULL_KEYS, item_no.alias("item_no"), *item_columns(col("col")))


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Summarize each pull's requests, failures, refetches, completion status, item count and offset gaps."""
    offsets = materialize(_offsets(with_item_count(pages)))
    request_stats = offsets.groupBy(*PULL_KEYS).agg(
        F.max("attempts").alias("attempts"),
        F.sum("requests").alias("requests"),
        F.sum(col("requests") - col("readable")).alias("failed_requests"),
        (F.sum("readable") - count("page_id")).alias("superseded_pages"),
        (count_if(col("item_count") == 0) > 0).alias("finished"),
    )
    expected_offset = coalesce(
        col("previous.page_skip") + col("previous.item_count"), lit(0)
    )
    item_stats = (
        _get_pages_until_empty(offsets)
        .groupBy(*PULL_KEYS)
        .agg(
            sum_or_zero("item_count").alias("item_count"),
            count_if(col("page_skip") != expected_offset).alias("gaps"),
        )
    )
    return request_stats.join(item_stats, PULL_KEYS, "left").fillna(
        0, ["item_count", "gaps"]
    )


def _with_array(
    pages: DataFrame, output_col: str, array_type: str, exact_numbers: bool
) -> DataFrame:
    responses = pages.withColumn(
        "_answer", when(col("http_status") == 200, col("body"))
    )
    parsed = with_json_fields(responses, "_answer", array_type, exact_numbers)
    return parsed.select(
        *pages.columns, get_field("fields", col("resource_type")).alias(output_col)
    )


def _offsets(pages: DataFrame) -> DataFrame:
    """Aggregate by pull and offset: request counts, and the ID and item count of the latest valid page, if any."""
    valid_page_id = when(col("item_count").isNotNull(), col("page_id"))
    return pages.groupBy(*PULL_KEYS, "page_skip").agg(
        F.max("attempt").alias("attempts"),
        count("*").alias("requests"),
        count("item_count").alias("readable"),
        F.max(valid_page_id).alias("page_id"),
        max_by("item_count", valid_page_id).alias("item_count"),
    )


def _get_pages_until_empty(offsets: DataFrame) -> DataFrame:
    """Return the latest valid pages through the first empty one, with ``items_before`` and the ``previous`` page."""
    valid_pages = offsets.filter(col("page_id").isNotNull())
    running_totals = with_running_aggregates(
        valid_pages.withColumn("block", floor(col("page_skip") / OFFSETS_PER_BLOCK)),
        PULL_KEYS,
        ["page_skip"],
        sums={
            "items_before": col("item_count"),
            "ends_before": (col("item_count") == 0).cast("int"),
        },
        maxima={"previous": struct("page_skip", "item_count")},
    )
    return running_totals.filter(col("ends_before") == 0)
