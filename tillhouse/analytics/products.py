"""Product reports: best sellers, unsold products and sales concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from tillhouse.functions.dates import utc_date
from tillhouse.operators.calendar import get_date_span
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import top_n_with_ties
from tillhouse.operators.running import with_range_blocks, with_running_aggregates
from tillhouse.session import materialize
from tillhouse.shop.records import (
    current_products,
    priced_lines,
    purchases,
    sales_by,
    sold_lines,
)


def get_best_sellers_by_category(
    carts: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products per category by items sold, including ties, with their share of category items."""
    product_dim = current_products(products, "category", "title AS name").filter(
        col("category").isNotNull()
    )
    product_sales = materialize(
        sales_by(sold_lines(carts), "product_id").join(product_dim, "product_id")
    )
    category_items = product_sales.groupBy("category").agg(
        F.sum("items_sold").alias("category_items")
    )
    best_sellers = lookup(
        top_n_with_ties(product_sales, ["category"], "items_sold", top_n, "sales_rank"),
        category_items,
        "category",
    )
    share = (col("items_sold") / col("category_items")).alias("item_share")
    return best_sellers.select(
        "product_id",
        "category",
        "sales_rank",
        "name",
        "items_sold",
        "total_sales",
        share,
    )


def find_unsold_products(
    products: DataFrame, carts: DataFrame, days: int = 28
) -> DataFrame:
    """Return products unsold in the ``days`` days ending on the latest sale date, with their last sale time, if any."""
    last_sales = materialize(
        priced_lines(purchases(carts))
        .groupBy("product_id")
        .agg(F.max("created_at").alias("last_sold_at"))
    )
    _, as_of_date = get_date_span(last_sales, utc_date("last_sold_at"))
    days_since_sale = datediff(lit(as_of_date).cast("date"), utc_date("last_sold_at"))
    product_dim = current_products(products, "title AS name", "category", "price")
    return product_dim.join(last_sales, "product_id", "left").filter(
        days_since_sale.isNull() | (days_since_sale >= days)
    )


def compute_sales_concentration(carts: DataFrame) -> DataFrame:
    """Rank all sold products by sales, with a running total and cumulative share of total sales."""
    sales = col("total_sales")
    order_by = [desc("total_sales"), "product_id"]
    partitioned_sales = with_range_blocks(
        sales_by(sold_lines(carts), "product_id").drop("items_sold"), *order_by
    )
    grand_total = partitioned_sales.agg(F.sum(sales).cast("double")).first()[0]
    ranked = with_running_aggregates(
        partitioned_sales,
        [],
        order_by,
        sums={"products_before": lit(1), "sales_before": sales},
    )
    running_sales = col("sales_before") + sales
    return ranked.select(
        "product_id",
        sales,
        (col("products_before") + 1).alias("sales_rank"),
        running_sales.alias("running_sales"),
        (running_sales.cast("double") / grand_total).alias("running_share"),
    )
