"""Job entry points for the daily run, its individual steps and its downstream reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from tillhouse.functions.money import sum_or_null_on_overflow
from tillhouse.plans import daily
from tillhouse.plans.comparison import compare_runs
from tillhouse.plans.configured import EXAMPLES, read_plan, with_relaxed_specs
from tillhouse.plans.drill import run_restart_drill
from tillhouse.plans.entries import Entry, Replay, Summary
from tillhouse.plans.runner import select_entries, run_plan
from tillhouse.quality.validation import QUARANTINED
from tillhouse.session import materialize
from tillhouse.shop import records, reports, transforms
from tillhouse.sources.csv_files import export_table, read_csv, write_csv
from tillhouse.sources.json_files import read_json_lines, write_json_lines
from tillhouse.sources.landing import Landing
from tillhouse.storage.warehouse import Warehouse

# The column summed as a control total for each table of the daily run.
CONTROL_COLUMNS = {
    "users_table": "age",
    "products_table": "price",
    "carts_table": "total_cart_value",
    "user_summary_table": "total_spent",
    "category_summary_table": "total_sales",
}


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load users, products and carts from the landed pages and rebuild both summaries.

    Returns each table's row count and control sum. Pass the ``run_id`` of a failed run to resume it.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "daily_run")
    run_plan(daily.DAILY_PLAN, Landing(spark, data_dir), warehouse, run_id)
    return _compute_control_sums(warehouse)


def daily_run_restart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate a daily run whose carts load fails, resume it, and report which attempt wrote each table."""
    warehouse = warehouse or Warehouse.scratch(spark, "daily_run_restart")
    attempts = run_restart_drill(
        daily.DAILY_PLAN, Landing(spark, data_dir), warehouse, daily.CARTS.table
    )
    counts_df = _count_rows(
        warehouse,
        {
            table: lit(attempt).alias("written_in")
            for table, attempt in attempts.items()
        },
    )
    return counts_df.select("table_name", "written_in", "row_count")


def daily_run_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the daily run's quarantined items by resource and reason, including the first item of each group.

    Reports on the warehouse's latest run. Any resource that has never been loaded is loaded first.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "daily_run_rejects")
    if missing := [
        resource
        for resource in daily.DAILY_RESOURCES
        if not warehouse.has_table(resource.table)
    ]:
        run_plan(missing, Landing(spark, data_dir), warehouse)
    first_item = min_by("item", struct("pull_id", "page_skip", "position")).alias(
        "first_item"
    )
    return (
        _read_quarantined(warehouse)
        .groupBy("resource_type", "reason")
        .agg(F.count("*").alias("items"), first_item)
    )


def daily_run_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    export_folder: str | None = None,
) -> DataFrame:
    """Export both daily summaries as CSV and build the data for both charts from the exports.

    Files are written to ``export_folder``, which defaults to the warehouse's ``exports`` folder. Tables are
    not modified unless the warehouse has no completed run, in which case the daily plan runs first.
    """
    warehouse = _ensure_daily_run(
        Landing(spark, data_dir),
        warehouse or Warehouse.scratch(spark, "daily_run_reports"),
    )
    return reports.combined_report(
        *(
            _export_and_read_back(warehouse, summary, export_folder)
            for summary in daily.DAILY_SUMMARIES
        )
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    specs_file: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Revalidate the daily run's quarantined items against relaxed specs, and load those that now pass.

    ``specs_file`` contains the rule overrides; the default allows an empty city, a missing brand and integer
    prices. The resulting tables match a full run under these rules, without rereading any pages.
    Returns table metrics before and after the replay. Pass the ``run_id`` of a failed replay to resume it.
    """
    resources = with_relaxed_specs(
        daily.DAILY_RESOURCES, specs_file or EXAMPLES / "relaxed_specs.toml"
    )
    landing = Landing(spark, data_dir)
    warehouse = _ensure_daily_run(
        landing, warehouse or Warehouse.scratch(spark, "quarantine_replay")
    )

    def count_quarantined() -> Column:
        counts = dict(
            _read_quarantined(warehouse).groupBy("resource_type").count().collect()
        )
        return _lookup_table_count(
            {resource.table: counts.get(resource.name, 0) for resource in resources}
        )

    rows_before = _lookup_table_count(
        {table: warehouse.table(table).count() for table in CONTROL_COLUMNS}
    )
    quarantined_before = count_quarantined()
    run_plan(
        [*map(Replay, resources), *daily.DAILY_SUMMARIES], landing, warehouse, run_id
    )
    quarantined_after = count_quarantined()
    return _compute_control_sums(warehouse).select(
        "table_name",
        rows_before.alias("rows_before"),
        "row_count",
        "control_sum",
        (quarantined_before - quarantined_after).alias("released_items"),
        quarantined_after.alias("quarantined_items"),
    )


def summary_run_diff(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    new_folder: str | None = None,
) -> DataFrame:
    """Compare the user and category summaries of two daily runs, to catch a bad pull before its tables are used.

    The old run is read from ``warehouse`` and the new run from the warehouse in ``new_folder``; either is
    built first if missing. By default, ``api_pages_next`` is reloaded in isolation from the old run.
    """
    old_warehouse = _ensure_daily_run(
        Landing(spark, data_dir),
        warehouse or Warehouse.scratch(spark, "summary_run_diff"),
    )
    next_landing = Landing(spark, data_dir, "api_pages_next")
    new_warehouse = old_warehouse.annex("next_run")
    if new_folder:
        return compare_runs(
            old_warehouse,
            _ensure_daily_run(
                next_landing, Warehouse(spark, new_folder, new_warehouse.namespace)
            ),
        )
    run_plan(daily.DAILY_PLAN, next_landing, new_warehouse)
    return compare_runs(old_warehouse, new_warehouse)


def plan_from_sql_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    plan_folder: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run a custom plan of resources and summaries, defined by ``plan.toml`` and SQL files in ``plan_folder``.

    Returns the plan's last table. Defaults to an example plan that counts recipe authors.
    """
    plan = read_plan(plan_folder or EXAMPLES / "recipe_authors", daily.DAILY_PLAN)
    warehouse = warehouse or Warehouse.scratch(spark, "plan_from_sql_files")
    run_plan(plan, Landing(spark, data_dir), warehouse, run_id)
    return (
        plan[-1].read(warehouse)
        if isinstance(plan[-1], Summary)
        else warehouse.table(plan[-1].table)
    )


def users_etl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load users from the landed pages, with the address flattened and the street extracted."""
    return _build(spark, data_dir, warehouse, daily.DAILY_PLAN, daily.USERS).table(
        daily.USERS.table
    )


def products_etl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the products priced above 50 from the landed pages."""
    return _build(spark, data_dir, warehouse, daily.DAILY_PLAN, daily.PRODUCTS).table(
        daily.PRODUCTS.table
    )


def carts_etl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load carts from the landed pages as one row per line item, each with its cart's total."""
    return _build(spark, data_dir, warehouse, daily.DAILY_PLAN, daily.CARTS).table(
        daily.CARTS.table
    )


def recipes_etl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load recipes from the landed pages; the resource is defined entirely in configuration."""
    return _build(spark, data_dir, warehouse, [daily.RECIPES], daily.RECIPES).table(
        daily.RECIPES.table
    )


def user_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate spending and items per user from the landed pages, ordered by user id."""
    return daily.USER_SUMMARY.read(
        _build(spark, data_dir, warehouse, daily.DAILY_PLAN, daily.USER_SUMMARY)
    )


def category_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate items and sales per category from the landed pages, lowest-selling category first."""
    return daily.CATEGORY_SUMMARY.read(
        _build(spark, data_dir, warehouse, daily.DAILY_PLAN, daily.CATEGORY_SUMMARY)
    )


def cuisine_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate recipes, authors and author spending per cuisine; the summary is defined entirely in configuration."""
    return daily.CUISINE_SUMMARY.read(
        _build_typed(spark, data_dir, warehouse, daily.CUISINE_SUMMARY)
    )


def city_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate buyers, big spenders and spending per city with a single SQL query over the user summary."""
    return daily.CITY_SUMMARY.read(
        _build_typed(spark, data_dir, warehouse, daily.CITY_SUMMARY)
    )


def user_spend_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the user summary as CSV and prepare it for a chart of spending by age group."""
    typed_warehouse = _build_typed(spark, data_dir, warehouse, daily.USER_SUMMARY)
    return reports.spending_by_age_report(
        _export_and_read_back(typed_warehouse, daily.USER_SUMMARY)
    )


def category_sales_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the category summary as CSV and prepare it for a chart of sales and items sold."""
    typed_warehouse = _build_typed(spark, data_dir, warehouse, daily.CATEGORY_SUMMARY)
    return reports.sales_by_category_report(
        _export_and_read_back(typed_warehouse, daily.CATEGORY_SUMMARY)
    )


def transform_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run only the users transform, staging the valid typed users as JSON and writing the result as CSV."""
    return _transform_valid(
        spark,
        data_dir,
        warehouse,
        "users",
        records.is_valid_user(),
        transforms.user_rows,
    )


def transform_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run only the products transform, staging the valid typed products as JSON and writing the result as CSV."""
    return _transform_valid(
        spark,
        data_dir,
        warehouse,
        "products",
        records.is_valid_product(),
        transforms.product_rows,
    )


def transform_carts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run only the carts transform, staging the valid typed carts as JSON and writing the result as CSV."""

    def materialize_and_transform(carts_df: DataFrame) -> DataFrame:
        return transforms.cart_line_rows(materialize(carts_df))

    return _transform_valid(
        spark,
        data_dir,
        warehouse,
        "carts",
        records.is_valid_cart(),
        materialize_and_transform,
    )


def _build(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    plan: Sequence[Entry],
    target: Entry,
) -> Warehouse:
    """Build the ``target`` table and its upstream dependencies, and return the warehouse that contains them."""
    warehouse = warehouse or Warehouse.scratch(spark, target.table)
    run_plan(select_entries(plan, [target.table]), Landing(spark, data_dir), warehouse)
    return warehouse


def _build_typed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, summary: Summary
) -> Warehouse:
    """Build a summary from the typed inputs, isolated from the daily run's tables."""
    typed_warehouse = (warehouse or Warehouse.scratch(spark, summary.table)).annex(
        daily.TYPED_ANNEX
    )
    return _build(spark, data_dir, typed_warehouse, daily.TYPED_PLAN, summary)


def _ensure_daily_run(landing: Landing, warehouse: Warehouse) -> Warehouse:
    """Run the daily plan if any of its tables is missing, and return the warehouse."""
    if not all(warehouse.has_table(entry.table) for entry in daily.DAILY_PLAN):
        run_plan(daily.DAILY_PLAN, landing, warehouse)
    return warehouse


def _export_and_read_back(
    warehouse: Warehouse, summary: Summary, folder: str | None = None
) -> DataFrame:
    """Export a stored summary and read the export back."""
    export_path = export_table(warehouse, summary.table, folder)
    return read_csv(warehouse.spark, export_path, warehouse.table(summary.table).schema)


def _read_quarantined(warehouse: Warehouse) -> DataFrame:
    validated_dfs = [
        resource.checked_items(warehouse).drop("record")
        for resource in daily.DAILY_RESOURCES
    ]
    return reduce(DataFrame.unionByName, validated_dfs).filter(
        col("outcome") == QUARANTINED
    )


def _compute_control_sums(warehouse: Warehouse) -> DataFrame:
    sums = {
        table: sum_or_null_on_overflow(col(column).cast("decimal(38,9)"))
        for table, column in CONTROL_COLUMNS.items()
    }
    return _count_rows(
        warehouse, {table: total.alias("control_sum") for table, total in sums.items()}
    )


def _lookup_table_count(counts: dict[str, int]) -> Column:
    """Look up each row's ``table_name`` in ``counts``, returning null if it is absent."""
    return coalesce(
        *[when(col("table_name") == table, count) for table, count in counts.items()]
    ).cast("long")


def _transform_valid(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    resource: str,
    is_valid: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse = (warehouse or Warehouse.scratch(spark, f"transform_{resource}")).annex(
        daily.TYPED_ANNEX
    )
    valid_df = (
        Landing(spark, data_dir)
        .table(resource)
        .filter(is_valid)
        .drop("record_no", "created_at", "fetched_at")
    )
    staging_path = write_json_lines(valid_df, warehouse, f"validated/{resource}.json")
    cleaned_df = transform(read_json_lines(spark, staging_path, valid_df.schema))
    return read_csv(
        spark,
        write_csv(cleaned_df, warehouse, f"cleaned/{resource}.csv"),
        cleaned_df.schema,
    )


def _count_rows(warehouse: Warehouse, agg_by_table: dict[str, Column]) -> DataFrame:
    """Return one row per table with its name, row count and one additional aggregate."""
    count_dfs = [
        warehouse.table(table).agg(
            lit(table).alias("table_name"), F.count("*").alias("row_count"), agg_expr
        )
        for table, agg_expr in agg_by_table.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)
