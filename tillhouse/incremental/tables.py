"""Shop tables maintained incrementally by merging changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, posexplode_outer, when

from tillhouse.incremental.merging import MergedTable, TotalsTable
from tillhouse.incremental.progress import Progress
from tillhouse.operators.joins import lookup
from tillhouse.session import cached
from tillhouse.shop import records
from tillhouse.sources.landing import SCHEMAS
from tillhouse.storage.batch_tables import AppendTable, UpsertTable
from tillhouse.storage.warehouse import Warehouse


def is_applicable(is_valid: Column) -> Column:
    """Check whether a change can be applied: it is either a valid record or a delete with a non-null id."""
    return is_valid | (col("deleted").eqNullSafe(True) & col("id").isNotNull())


def users_table(warehouse: Warehouse) -> MergedTable:
    """Return the users table: one unvalidated row per user, with the address flattened."""
    schema = (
        "user_id bigint, first_name string, last_name string, gender string, age bigint, "
        "address_line string, city string, postal_code string"
    )
    column_mapping = {
        "first_name": col("firstname"),
        "last_name": col("lastname"),
        "address_line": col("address.address"),
        "city": col("address.city"),
        "postal_code": col("address.postalcode"),
    }
    return MergedTable(
        warehouse,
        "current_users",
        schema,
        "user_id",
        lambda users: users.withColumns(column_mapping),
    )


def products_table(warehouse: Warehouse, name: str = "current_products") -> MergedTable:
    """Return the products table: one row per product with a category and a price above the threshold."""
    schema = "product_id bigint, name string, category string, brand string, price decimal(12,2)"
    is_eligible = col("category").isNotNull() & (
        col("price") > records.PRICE_THRESHOLD
    ).eqNullSafe(True)
    derived_cols = {"name": col("title"), "deleted": col("deleted") | ~is_eligible}
    return MergedTable(
        warehouse,
        name,
        schema,
        "product_id",
        lambda products: products.withColumns(derived_cols),
    )


def get_cart_lines_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of all lines of carts with a line above the price threshold. A change replaces the whole cart."""
    schema = (
        "cart_id bigint, line_no int, user_id bigint, product_id bigint, quantity bigint, "
        "price decimal(12,2), total_cart_value decimal(38,2)"
    )

    def explode_lines(carts: DataFrame) -> DataFrame:
        active_lines = when(~col("deleted"), col("products"))
        return (
            _with_qualifying_total(carts, "total_cart_value")
            .select("*", posexplode_outer(active_lines).alias("position", "line"))
            .selectExpr(
                "*",
                "position + 1 AS line_no",
                "line.id AS product_id",
                "line.quantity",
                "line.price",
            )
        )

    return MergedTable(
        warehouse, "current_cart_lines", schema, "cart_id", explode_lines
    )


def get_rejected_cart_changes_table(warehouse: Warehouse) -> UpsertTable:
    """Return the quarantine table that stores each rejected cart change once."""
    return UpsertTable(
        warehouse, "quarantine/cart_changes", SCHEMAS["cart_changes"], ["change_no"]
    )


def refresh_user_totals(checkpoint: Progress) -> DataFrame:
    """Incrementally update and return the cart count, item count and total spend per user.

    A changed cart is subtracted from its previous user's totals and added to its new user's. No other
    carts are re-aggregated, even for the affected users.
    """
    schema = "user_id bigint, cart_count bigint, total_items bigint, total_spent decimal(38,2)"
    count_cols = {
        "cart_count": lit(1),
        "total_items": when(~col("deleted"), records.cart_items()),
    }
    cart_totals = MergedTable(
        checkpoint.warehouse,
        "user_totals/carts",
        f"cart_id bigint, {schema}",
        "cart_id",
        lambda df: _with_qualifying_total(df, "total_spent").withColumns(count_cols),
    )
    summary = TotalsTable(
        checkpoint.warehouse, "user_totals/summary", schema, ["user_id"]
    )

    def add_carts(carts: DataFrame, _: int) -> None:
        cart_totals.start(carts.filter(records.is_valid_cart()))
        summary.follow(cart_totals, lambda df: df)

    def apply_changes(changes: DataFrame) -> None:
        cart_totals.merge(changes.filter(is_applicable(records.is_valid_cart())))
        summary.follow(cart_totals, lambda df: df)

    summary.follow(cart_totals, lambda df: df)
    checkpoint.take_new("carts", add_carts)
    checkpoint.take_by_landing_time("cart_changes", apply_changes)
    return summary.read().filter(col("cart_count") > 0)


def refresh_category_totals(checkpoint: Progress) -> DataFrame:
    """Update and return items sold and sales per category as products change and new carts arrive.

    Carts are aggregated by product only once. When a product changes, its existing totals are moved
    from its old category to its new one.
    """
    warehouse = checkpoint.warehouse
    measures_schema = "items_sold bigint, total_sales decimal(38,2)"
    sales = AppendTable(
        warehouse, "category_totals/sales", f"product_id bigint, {measures_schema}"
    )
    catalogue = products_table(warehouse, "category_totals/products")
    schema = f"category string, product_count bigint, {measures_schema}"
    summary = TotalsTable(warehouse, "category_totals/summary", schema, ["category"])

    def with_sales(products: DataFrame) -> DataFrame:
        product_sales = products.join(sales.rows(), "product_id").withColumn(
            "product_count", lit(0)
        )
        return (
            products.withColumn("product_count", lit(1))
            .unionByName(product_sales, True)
            .fillna(0, list(records.SALES_COLUMNS))
        )

    def sync_summary() -> None:
        summary.follow(catalogue, with_sales, others=sales.next_batch())

    def add_carts(carts: DataFrame, batch_id: int) -> None:
        lines = records.priced_lines(
            _get_newly_qualified_carts(carts, batch_id, warehouse)
        )
        with cached(records.sales_by(lines, "product_id")) as product_sales:
            eligible_sales = (
                catalogue.read()
                .join(product_sales, "product_id")
                .withColumn("product_count", lit(0))
            )
            summary.add(catalogue.stored.next_batch() + batch_id, eligible_sales)
            sales.append(batch_id, product_sales)

    def add_products(products: DataFrame, _: int) -> None:
        catalogue.start(products)
        sync_summary()

    def apply_changes(changes: DataFrame) -> None:
        catalogue.merge(changes)
        sync_summary()

    sync_summary()
    checkpoint.take_new("carts", add_carts)
    checkpoint.take_new("products", add_products)
    checkpoint.take_by_landing_time("product_changes", apply_changes)
    return summary.read().filter(col("product_count") > 0).drop("product_count")


def _get_newly_qualified_carts(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse
) -> DataFrame:
    """Return the ``products`` of valid cart rows, from this batch or earlier ones, that first qualify in this batch.

    A row qualifies once its cart id has a line above the price threshold. Rows without such a line are
    stored in full because their id may qualify later. Other rows are stored without their lines.
    """
    schema = f"{SCHEMAS['carts']}, delivery bigint, is_dear boolean"
    state_table = AppendTable(warehouse, "category_totals/carts", schema, ["is_dear"])
    has_qualifying_line = col("is_dear")
    carts = batch_df.filter(records.is_valid_cart()).withColumn(
        "is_dear", records.has_line_above_threshold()
    )
    state_cols = {
        "delivery": lit(batch_id),
        "products": when(~has_qualifying_line, col("products")),
    }
    state_table.append(batch_id, carts.withColumns(state_cols))
    first_qualifying_batches = (
        state_table.rows()
        .filter(has_qualifying_line)
        .groupBy("id")
        .agg(F.min("delivery").alias("dear_since"))
    )
    buffered_carts = lookup(
        state_table.rows().filter(~has_qualifying_line), first_qualifying_batches, "id"
    )
    newly_qualified_carts = buffered_carts.filter(
        greatest("delivery", "dear_since") == batch_id
    )
    return (
        carts.filter(has_qualifying_line)
        .select("products")
        .union(newly_qualified_carts.select("products"))
    )


def _with_qualifying_total(carts: DataFrame, total_col: str) -> DataFrame:
    """Sum each cart's lines above the price threshold into ``total_col``, and soft-delete carts that have none."""
    flagged_carts = carts.withColumn(
        "deleted", col("deleted") | ~records.has_line_above_threshold()
    )
    qualifying_total = when(
        ~col("deleted"), records.cart_value(above=records.PRICE_THRESHOLD)
    )
    return flagged_carts.withColumnRenamed("userid", "user_id").withColumn(
        total_col, qualifying_total
    )
