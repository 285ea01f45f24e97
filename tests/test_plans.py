"""Test running, rerunning, resuming and extending a pipeline plan from Python and the CLI."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    make_cart,
    make_api_page,
    get_physical_plan,
    product,
    query_reference_tables,
    collect_rows,
)
from tillhouse import cli
from tillhouse.plans import daily, jobs
from tillhouse.plans.entries import Resource, Summary, TypedLoad
from tillhouse.plans.runner import RetryPolicy, RunFailed, run_plan
from tillhouse.plans.sql_steps import sql_query, sql_transform
from tillhouse.quality import checks
from tillhouse.session import materialize
from tillhouse.shop import transforms
from tillhouse.sources.csv_files import write_csv


def test_new_run_overwrites_previous_output(spark, landed, warehouse):
    def run_products_etl(*items):
        landed.add(
            "api_pages",
            [
                make_api_page("products", 0, list(items)),
                make_api_page("products", 20, []),
            ],
        )
        return collect_rows(jobs.products_etl(spark, landed.folder, warehouse))

    item = {"id": 1, "title": "", "category": "tea", "brand": 'J, "o"', "price": 60.5}
    assert run_products_etl(item, item | {"price": 50.0}, item | {"price": 60}) == [
        (1, "", "tea", 'J, "o"', Decimal("60.5"))
    ]
    rejects_df = jobs.daily_run_rejects(spark, landed.folder, warehouse)
    assert collect_rows(rejects_df, "resource_type", "reason", "items") == [
        ("products", "invalid: price", 1)
    ]

    assert [row[0] for row in run_products_etl(item | {"id": 2})] == [2]
    assert collect_rows(
        daily.PRODUCTS.checked_items(warehouse), "item_id", "outcome"
    ) == [(2, "valid")]
    csv_lines = collect_rows(
        spark.read.text(warehouse.path("cleaned/products.csv")).distinct()
    )
    assert csv_lines == [
        ('2,"",tea,"J, ""o""",60.500000000',),
        ("product_id,name,category,brand,price",),
    ]


def test_every_fetched_sample_user_is_loaded_or_reported_as_rejected(spark, sample_dir):
    rejects_df = jobs.daily_run_rejects(spark, sample_dir).filter(
        "resource_type = 'users'"
    )
    not_loaded_sql = "SELECT count(*) - (SELECT count(*) FROM users_etl) FROM pulled_items WHERE resource_type = 'users'"
    assert collect_rows(rejects_df.selectExpr("sum(items)")) == query_reference_tables(
        sample_dir, not_loaded_sql, "pulled_items", "users_etl"
    )


def test_resource_and_summary_can_be_defined_in_sql(landed, warehouse):
    reviews = Resource(
        name="reviews",
        spec={"stars": checks.positive_integer},
        record_schema="stars bigint",
        transform=sql_transform(
            "SELECT stars FROM records WHERE stars >= :least;", least=3
        ),
        table_schema="stars bigint",
    )
    summary_sql = "WITH sums AS (SELECT sum(stars) AS stars FROM reviews_table) SELECT stars, '{}' AS note FROM sums"
    landed.add(
        "api_pages",
        [
            make_api_page("reviews", 0, [{"stars": n} for n in (5, 4, 1, "5")]),
            make_api_page("reviews", 4, []),
        ],
    )
    run_plan(
        [reviews, Summary("stars_table", sql_query(summary_sql), ("reviews_table",))],
        landed,
        warehouse,
    )
    assert collect_rows(
        warehouse.spark.table(f"{warehouse.namespace}.stars_table")
    ) == [(9, "{}")]


def test_unknown_dependency_raises_before_any_write(landed, warehouse, tmp_path):
    with pytest.raises(ValueError, match="carts_table"):
        run_plan([daily.USERS, daily.USER_SUMMARY], landed, warehouse)
    assert not (tmp_path / "warehouse").exists()


def test_failed_step_is_retried_blocks_only_dependents_and_can_be_resumed(
    landed, warehouse
):
    calls = Counter()

    def make_flaky_load(name, num_failures):
        def transform(df):
            calls[name] += 1
            if calls[name] <= num_failures:
                raise OSError("an outage made up for the test")
            return df

        return TypedLoad(name, "products", transform)

    landed.add("products", [product(1)])
    plan = [
        make_flaky_load("sound", 0),
        make_flaky_load("shaky", 4),
        Summary("copy", lambda df: df, ("shaky",)),
    ]
    with pytest.raises(RunFailed) as exc_info:
        run_plan(plan, landed, warehouse, "2025-01-06", RetryPolicy(pause_seconds=0))
    assert (list(exc_info.value.failed), exc_info.value.waiting) == (
        ["shaky"],
        ["copy"],
    )
    assert [warehouse.has_table(entry.table) for entry in plan] == [True, False, False]

    run_plan(plan, landed, warehouse, exc_info.value.run_id)
    assert calls == {"sound": 1, "shaky": 5}
    assert warehouse.table("copy").count() == 1


def test_run_cannot_be_resumed_after_newer_run_starts(landed, warehouse):
    plan = [TypedLoad("copy", "products", lambda df: df)]
    for run_id in ("monday", "monday", "tuesday"):
        run_plan(plan, landed, warehouse, run_id)
    with pytest.raises(ValueError, match="tuesday"):
        run_plan(plan, landed, warehouse, "monday")


def test_carts_transform_parses_json_once(spark, landed, monkeypatch):
    plans = []
    for module in (jobs, transforms):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: plans.append(get_physical_plan(df)) or materialize(df),
        )
    monkeypatch.setattr(
        jobs,
        "write_csv",
        lambda df, *args: plans.append(get_physical_plan(df)) or write_csv(df, *args),
    )
    landed.add("carts", [make_cart(1, 7, 1), make_cart(1, 8, 2)])
    assert collect_rows(
        jobs.transform_carts(spark, landed.folder), "total_cart_value"
    ) == [(120,), (120,)]
    assert ["Scan json" in plan for plan in plans] == [True, False, False]


def test_cli_forwards_warehouse_arguments(spark, landed, tmp_path, capsys):
    landed.add("products", [product(1, title="Kettle")])
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "my store"),
        "--namespace",
        "from_command_line",
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["product_history", "--landing", landed.folder, *warehouse_args]
        ),
    )
    assert "Kettle" in capsys.readouterr().out
    assert spark.table("from_command_line.product_history_table").count() == 1


def test_cli_forwards_job_options_and_writes_output(spark, landed, tmp_path):
    landed.add("api_pages", [make_api_page("users", skip, [{}]) for skip in range(3)])
    output_path = str(tmp_path / "result")
    arguments = [
        "fetch_with_cap",
        "--landing",
        landed.folder,
        "--max-limit",
        "2",
        "--output",
        output_path,
    ]
    cli.run(spark, cli.build_parser().parse_args(arguments))
    assert spark.read.parquet(output_path).count() == 2
