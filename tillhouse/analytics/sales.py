"""Sales reports by category, brand, age group and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    grouping,
    lag,
    lit,
    row_number,
    size,
    when,
)

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import MONEY_TYPE, sum_or_zero
from tillhouse.operators.calendar import get_date_span, fill_dates
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, estimate_partitions
from tillhouse.shop import records

# Minimum age for each pivot column, in descending order.
AGE_GROUPS = {"from_60": 60, "from_40": 40, "from_20": 20, "under_20": 1}
AGE_UNKNOWN = "age_unknown"

# Buyers above this line count (e.g. guest accounts) are pre-aggregated by brand before repartitioning to avoid skew.
BUSY_BUYER_LINES = 20_000


def denormalize_cart_lines(
    carts: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lines of valid, deduplicated carts enriched with buyer and product attributes."""
    user_dim = records.current_users(users, "age", "gender", "address.city")
    lines = records.priced_lines(
        lookup(records.valid_carts(carts.distinct()), user_dim, "user_id", "left")
    )
    enriched_lines = lookup(
        lines,
        records.current_products(products, "category", "brand"),
        "product_id",
        "left",
    )
    return enriched_lines.select(
        *["record_no", "line_no", "cart_id", "created_at"],
        *["user_id", "age", "gender", "city"],
        *[
            "product_id",
            "category",
            "brand",
            "quantity",
            "price",
            col("amount").cast(MONEY_TYPE),
        ],
    )


def pivot_category_sales_by_age(
    carts: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Pivot sales to one row per category and one column per buyer age group."""
    age_group = coalesce(
        *[when(col("age") >= min_age, name) for name, min_age in AGE_GROUPS.items()],
        lit(AGE_UNKNOWN),
    )
    pivot_cols = [*reversed(AGE_GROUPS), AGE_UNKNOWN]
    carts_with_age = lookup(
        records.valid_carts(carts),
        records.current_users(users, "age"),
        "user_id",
        "left",
    )
    product_sales = records.sales_by(
        records.priced_lines(carts_with_age.withColumn("age_group", age_group)),
        "product_id",
        "age_group",
    )
    return (
        product_sales.join(
            records.current_products(products, "category"), "product_id", "left"
        )
        .groupBy("category")
        .agg(
            *[
                sum_or_zero(when(col("age_group") == name, col("total_sales"))).alias(
                    name
                )
                for name in pivot_cols
            ]
        )
    )


def compute_brand_rollup(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute items, sales and exact distinct buyers per brand within category, per category and overall.

    Each buyer's first row is flagged per brand, per category and overall. The flags are additive,
    like sales, so only brand totals are rolled up and no task has to hold a set of buyer IDs.
    """
    buyer_window = Window.partitionBy("user_id").orderBy("category", "brand")
    is_first = {"all": row_number().over(buyer_window) == 1}
    for level, parent_level in (("category", "all"), ("brand", "category")):
        is_first[level] = is_first[parent_level] | ~lag(level).over(
            buyer_window
        ).eqNullSafe(col(level))
    first_row_flags = {
        f"{level}_buyers": flag.cast("int") for level, flag in is_first.items()
    }
    sum_exprs = [
        F.sum(name).alias(name) for name in (*records.SALES_COLUMNS, *first_row_flags)
    ]
    grain = (
        when(grouping("category") == 1, "all")
        .when(grouping("brand") == 1, "category")
        .otherwise("brand")
    )
    buyer_count = coalesce(
        *[when(col("grain") == level, col(f"{level}_buyers")) for level in is_first]
    )
    return (
        _partition_sales_by_buyer(carts, products)
        .withColumns(first_row_flags)
        .groupBy("category", "brand")
        .agg(*sum_exprs)
        .rollup("category", "brand")
        .agg(grain.alias("grain"), *sum_exprs)
        .select(
            "grain",
            "category",
            "brand",
            *records.SALES_COLUMNS,
            buyer_count.alias("buyers"),
        )
    )


def _partition_sales_by_buyer(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales of known products with category and brand, repartitioned by buyer into bounded-size partitions."""
    line_counts = materialize(
        records.valid_carts(carts)
        .groupBy("user_id")
        .agg(F.sum(size("products")).alias("lines"))
    )
    num_partitions = estimate_partitions(
        carts.sparkSession, line_counts.agg(F.sum("lines")).first()[0] or 0
    )
    skewed_buyers = materialize(
        line_counts.filter(col("lines") > BUSY_BUYER_LINES), replacing=line_counts
    )
    lines = lookup(
        records.sold_lines(carts),
        records.current_products(products, "category", "brand"),
        "product_id",
    )
    group_cols = ["user_id", "category", "brand"]
    sales = (
        lookup(lines, skewed_buyers, "user_id", "anti")
        .select(*group_cols, "quantity", "amount")
        .toDF(*group_cols, *records.SALES_COLUMNS)
    )
    if not skewed_buyers.isEmpty():
        sales = sales.unionByName(
            records.sales_by(
                lookup(lines, skewed_buyers, "user_id", "semi"), *group_cols
            )
        )
    return sales.repartition(num_partitions, "user_id")


def aggregate_daily_category_sales(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate items and sales by non-null category and ``sale_date``, materializing the small but expensive result."""
    lines = records.priced_lines(
        records.purchases(carts).withColumn("sale_date", utc_date("created_at"))
    )
    product_dim = records.current_products(products, "category").filter(
        col("category").isNotNull()
    )
    return materialize(records.sales_by_category(lines, product_dim, "sale_date"))


def compute_daily_trend(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute zero-filled daily sales per category with a rolling seven-day total and week-over-week change."""
    daily_sales = aggregate_daily_category_sales(carts, products).withColumnRenamed(
        "total_sales", "day_sales"
    )
    categories = daily_sales.select("category").distinct()
    category_window = Window.partitionBy("category").orderBy("sale_date")
    return fill_dates(
        daily_sales,
        categories,
        "sale_date",
        get_date_span(daily_sales, "sale_date"),
        zeros=["day_sales"],
    ).select(
        "category",
        "sale_date",
        "day_sales",
        F.sum("day_sales").over(category_window.rowsBetween(-6, 0)).alias("sales_7d"),
        (col("day_sales") - lag("day_sales", 7).over(category_window)).alias(
            "week_change"
        ),
    )
