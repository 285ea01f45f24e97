"""Base views over the typed input tables, shared by most jobs.

Carts contain invalid rows, which are filtered out. Users and products contain duplicate ids; the
most recently ingested row is the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    size,
)

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.joins import lookup, with_membership_flag
from tillhouse.operators.ranking import get_latest_records

# A product or cart line is high-priced if its price is strictly above this threshold.
PRICE_THRESHOLD = 50

SALES_COLUMNS = ("items_sold", "total_sales")


def _all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_valid_user() -> Column:
    """Check that all fields except city are non-null, age is positive and city is not an empty string."""
    has_required_fields = _all_not_null(
        "id",
        "firstname",
        "lastname",
        "gender",
        "age",
        "address.address",
        "address.postalcode",
    )
    return has_required_fields & (col("age") > 0) & ~col("address.city").eqNullSafe("")


def is_valid_product() -> Column:
    """Check that all fields are non-null and the price is positive."""
    return _all_not_null("id", "title", "category", "brand", "price") & (
        col("price") > 0
    )


def is_valid_cart() -> Column:
    """Check that id, user and products are non-null and every line has an id and a positive quantity and price."""
    all_lines_valid = expr(
        "forall(products, line -> line.id IS NOT NULL AND line.quantity > 0 AND line.price > 0)"
    )
    return _all_not_null("id", "userid", "products") & all_lines_valid.eqNullSafe(True)


def valid_carts(carts: DataFrame) -> DataFrame:
    """Return valid carts with keys renamed to ``cart_id`` and ``user_id``. Duplicates are retained."""
    return carts.filter(is_valid_cart()).withColumnsRenamed(
        {"id": "cart_id", "userid": "user_id"}
    )


def explode_lines(carts: DataFrame) -> DataFrame:
    """Explode ``products`` into one row per line with line_no, product_id, quantity and price."""
    passthrough_columns = [column for column in carts.columns if column != "products"]
    return carts.select(
        *passthrough_columns, posexplode("products").alias("position", "line")
    ).selectExpr(
        *passthrough_columns,
        "position + 1 AS line_no",
        "line.id AS product_id",
        "line.quantity",
        "line.price",
    )


def priced_lines(carts: DataFrame) -> DataFrame:
    """Explode already validated carts into lines and add each line's ``amount``."""
    return explode_lines(carts).withColumn("amount", col("quantity") * col("price"))


def sold_lines(carts: DataFrame) -> DataFrame:
    """Return the lines of all valid carts, each with its ``amount`` and the cart-level columns."""
    return priced_lines(valid_carts(carts))


def purchases(carts: DataFrame) -> DataFrame:
    """Return valid carts that have a purchase timestamp and at least one line."""
    return valid_carts(
        carts.filter(col("created_at").isNotNull() & (size("products") > 0))
    )


def has_line_above_threshold(threshold: int = PRICE_THRESHOLD) -> Column:
    """Check whether an individual cart row has a line priced above the threshold."""
    return coalesce(array_max("products.price") > threshold, lit(False))


def with_cart_kept(carts: DataFrame) -> DataFrame:
    """Add ``cart_kept``: whether any row with this cart id has a high-priced line. Only rows without one are shuffled."""
    high_priced = carts.filter(has_line_above_threshold())
    low_priced = carts.filter(~has_line_above_threshold())
    return high_priced.withColumn("cart_kept", lit(True)).union(
        with_membership_flag(low_priced, high_priced.select("cart_id"), "cart_kept")
    )


def cart_value(above: int = 0) -> Column:
    """Sum a cart row's line amounts, including only lines with a price strictly greater than ``above``."""
    return aggregate(
        F.filter("products", lambda line: line.price > above),
        lit(0).cast(MONEY_TYPE),
        lambda total, line: total + line.quantity * line.price,
    )


def cart_items() -> Column:
    """Sum a cart row's line quantities."""
    return aggregate(
        "products.quantity",
        lit(0).cast("bigint"),
        lambda total, quantity: total + quantity,
    )


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each non-null id."""
    return get_latest_records(
        records.filter(col("id").isNotNull()), ["id"], ["record_no"]
    )


def current_users(users: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per ``user_id``, reading only the given columns or SQL expressions."""
    return (
        deduplicate_by_id(users.selectExpr("record_no", "id", *columns))
        .withColumnRenamed("id", "user_id")
        .drop("record_no")
    )


def current_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per ``product_id``, reading only the given columns or SQL expressions."""
    projected = products.selectExpr("record_no", "id", *columns)
    return (
        deduplicate_by_id(projected)
        .withColumnRenamed("id", "product_id")
        .drop("record_no")
    )


def product_states(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's version history: one row per ``modified_at``, which is null for the initial version.

    Changes with the same timestamp are deduplicated to the most recently ingested. ``deleted`` is never null.
    """
    deduplicated_changes = get_latest_records(
        changes.filter(col("id").isNotNull()), ["id", "modified_at"], ["change_no"]
    )
    return (
        deduplicated_changes.drop("change_no", "fetched_at")
        .unionByName(
            deduplicate_by_id(products).drop("record_no"), allowMissingColumns=True
        )
        .withColumn("deleted", col("deleted").eqNullSafe(True))
        .withColumnRenamed("id", "product_id")
    )


def sales_by(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate priced lines into ``items_sold`` and ``total_sales`` per key."""
    return lines.groupBy(*keys).agg(
        F.sum("quantity").alias("items_sold"), F.sum("amount").alias("total_sales")
    )


def sales_by_category(
    lines: DataFrame, catalogue: DataFrame, period_column: str, how: str = "inner"
) -> DataFrame:
    """Aggregate sales by ``category`` and ``period_column``; a left join gives unmatched products a null category."""
    return sales_by(
        lookup(lines, catalogue, "product_id", how), "category", period_column
    )


def spending_per_user(carts: DataFrame) -> DataFrame:
    """Compute ``total_items`` and ``total_amount`` over each user's valid carts, with no price threshold."""
    totals = [
        F.sum("quantity").alias("total_items"),
        F.sum("amount").alias("total_amount"),
    ]
    return sold_lines(carts).groupBy("user_id").agg(*totals)
