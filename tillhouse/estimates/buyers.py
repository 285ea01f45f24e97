"""Approximate distinct buyer counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from tillhouse.functions.dates import utc_date, utc_month
from tillhouse.incremental.progress import Progress
from tillhouse.operators.calendar import get_date_span, explode_date_span
from tillhouse.operators.joins import lookup
from tillhouse.session import cached
from tillhouse.shop.records import current_products, explode_lines, purchases
from tillhouse.storage.batch_tables import UpsertTable

# 2^14 registers: a sketch takes at most 16 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_monthly_category_reach(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers and carts per category and month. Unknown products have a null category."""
    lines = explode_lines(
        purchases(carts).withColumn("month_start", utc_month("created_at"))
    )
    return (
        lookup(lines, current_products(products, "category"), "product_id", "left")
        .groupBy("category", "month_start")
        .agg(
            hll_sketch_estimate(_build_hll_sketch("user_id")).alias("buyers"),
            hll_sketch_estimate(_build_hll_sketch("cart_id")).alias("cart_count"),
        )
    )


def update_daily_buyer_sketches(checkpoint: Progress) -> DataFrame:
    """Merge new carts into the stored ``buyers`` sketches, one per ``sale_date``, and return the updated table.

    Adding the same buyer to a sketch is idempotent, so duplicate deliveries do not affect the result.
    """
    table = UpsertTable(
        checkpoint.warehouse,
        "daily_buyers",
        "sale_date date, buyers binary",
        ["sale_date"],
    )

    def upsert_batch(carts: DataFrame, batch_id: int) -> None:
        by_date = purchases(carts).groupBy(utc_date("created_at").alias("sale_date"))
        with cached(
            by_date.agg(_build_hll_sketch("user_id").alias("buyers"))
        ) as new_sketches:
            sketches_by_date = new_sketches.union(
                table.read(matching=new_sketches)
            ).groupBy("sale_date")
            table.upsert(
                batch_id, sketches_by_date.agg(hll_union_agg("buyers").alias("buyers"))
            )

    checkpoint.take_new("carts", upsert_batch)
    return table.read()


def estimate_rolling_buyers(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate daily, rolling ``days``-day and cumulative distinct buyers for each date.

    The windows contain one sketch per date, so the date range bounds their size.
    """
    date_span = get_date_span(daily_sketches, "sale_date")
    date_spine = daily_sketches.sparkSession.range(1).select(
        explode_date_span(date_span).alias("sale_date")
    )

    def estimate_buyers_since(frame_start: int) -> Column:
        window = Window.orderBy("sale_date").rowsBetween(frame_start, Window.currentRow)
        return hll_sketch_estimate(hll_union_agg("buyers").over(window))

    return date_spine.join(daily_sketches, "sale_date", "left").select(
        "sale_date",
        estimate_buyers_since(Window.currentRow).alias("buyers_1d"),
        estimate_buyers_since(1 - days).alias(f"buyers_{days}d"),
        estimate_buyers_since(Window.unboundedPreceding).alias("buyers_to_date"),
    )


def _build_hll_sketch(col_name: str) -> Column:
    return hll_sketch_agg(col_name, HLL_LG_CONFIG_K)
