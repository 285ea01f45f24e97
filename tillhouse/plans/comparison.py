"""Compare the summary tables of two daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tillhouse.plans.daily import DAILY_SUMMARIES
from tillhouse.storage.warehouse import Warehouse

_SIDES = ("old", "new")


def compare_runs(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row for each user or category whose summary differs in any column value or in row count."""
    users, categories = (
        [warehouse.table(summary.table) for warehouse in (old, new)]
        for summary in DAILY_SUMMARIES
    )
    return _diff_summary("user", users, "user_id", "total_items", "total_spent").union(
        _diff_summary("category", categories, "category", "items_sold", "total_sales")
    )


def _diff_summary(
    summary_name: str,
    tables: list[DataFrame],
    key: str,
    items_col: str,
    amount_col: str,
) -> DataFrame:
    old_df, new_df = (
        table.withColumn("side", lit(side)) for side, table in zip(_SIDES, tables)
    )
    row_counts = [count_if(col("side") == side).alias(side) for side in _SIDES]
    metrics = [F.sum(side).alias(f"{side}_rows") for side in _SIDES]
    for label, column in (("items", items_col), ("amount", amount_col)):
        metrics += [
            F.max(when(col(side) > 0, col(column))).alias(f"{side}_{label}")
            for side in _SIDES
        ]
    has_changed = bool_or(col("old") != col("new"))
    change_type = (
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(has_changed, "changed")
    )
    return (
        old_df.unionByName(new_df)
        .groupBy(tables[0].columns)
        .agg(*row_counts)
        .groupBy(
            lit(summary_name).alias("summary_name"),
            col(key).cast("string").alias("summary_key"),
        )
        .agg(change_type.alias("change_type"), *metrics)
        .dropna(subset="change_type")
    )
