"""Tests for daily runs, reports, replays, run diffs and file-based plans. All records are synthetic."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.support import (
    make_cart,
    make_api_page,
    product,
    collect_rows,
    run_reference_query,
    user,
)
from tillhouse import cli
from tillhouse.plans import daily, jobs
from tillhouse.plans.comparison import compare_runs
from tillhouse.plans.configured import EXAMPLES, with_relaxed_specs
from tillhouse.plans.runner import run_plan
from tillhouse.sources.landing import Landing


def person(number, city="Tarn"):
    address = {"address": "4 Vero Street", "city": city, "postalCode": "01234"}
    return {
        "id": number,
        "firstName": "Ila",
        "lastName": "Vost",
        "age": 30,
        "gender": "female",
        "address": address,
    }


def make_product_payload(number, category="tea", **fields):
    return {
        "id": number,
        "title": "Pot",
        "category": category,
        "brand": "Joro",
        "price": 60.5,
        **fields,
    }


def make_cart_payload(number, user_id, product_id=1, price=60.5, quantity=1):
    return {
        "id": number,
        "userId": user_id,
        "products": [{"id": product_id, "quantity": quantity, "price": price}],
    }


def land_api_pages(landing, **payloads):
    landing.add(
        "api_pages",
        [
            make_api_page(resource, skip, page_items)
            for resource in payloads
            for skip, page_items in ((0, payloads[resource]), (999, []))
        ],
    )


def tables(warehouse):
    return {
        entry.table: collect_rows(warehouse.table(entry.table))
        for entry in daily.DAILY_PLAN
    }


def test_run_reads_api_pages_once_and_returns_sorted_summaries(
    spark, landed, warehouse, monkeypatch
):
    ids = [5, 3, 8, 1, 7, 2, 6, 4]
    carts = [
        make_cart_payload(n, n, n, price=99.5 - n, quantity=1 + n % 2) for n in ids
    ]
    land_api_pages(
        landed,
        users=[*map(person, ids)],
        products=[make_product_payload(n, f"c{n}") for n in ids],
        carts=carts,
    )
    tables_read, read_table = [], Landing.table
    monkeypatch.setattr(
        Landing,
        "table",
        lambda landing, name: tables_read.append(name) or read_table(landing, name),
    )
    assert [
        row.user_id
        for row in jobs.user_summary(spark, landed.folder, warehouse).collect()
    ] == sorted(ids)
    assert tables_read == ["api_pages"]
    categories = jobs.category_summary(spark, landed.folder, warehouse).collect()
    assert [row.category for row in categories] == [
        "c8",
        "c6",
        "c4",
        "c2",
        "c7",
        "c5",
        "c3",
        "c1",
    ]


def test_run_loads_in_range_totals_and_tolerates_overflow(spark, landed, warehouse):
    carts = [
        make_cart_payload(1, 1, price=2e28),
        make_cart_payload(2, 1, price=2e28, quantity=5),
        *(make_cart_payload(n, 2, price=6e28) for n in (3, 4)),
    ]
    land_api_pages(
        landed,
        users=[person(1), person(2)],
        products=[make_product_payload(1)],
        carts=carts,
    )
    assert ("carts_table", 3, None) in collect_rows(
        jobs.daily_run(spark, landed.folder, warehouse)
    )
    assert collect_rows(
        warehouse.table("user_summary_table"), "user_id", "total_spent"
    ) == [(1, 2 * 10**28), (2, None)]
    rejects = jobs.daily_run_rejects(spark, landed.folder, warehouse)
    assert collect_rows(rejects, "reason", "items") == [
        ("unloadable: total_cart_value", 1)
    ]


def test_reports_export_stored_summaries_without_modifying_tables(
    spark, landed, warehouse, tmp_path
):
    cities = [None, ' a,"b"\\\n']
    land_api_pages(
        landed,
        users=[person(1, city) for city in cities],
        products=[make_product_payload(1, "")],
        carts=[make_cart_payload(1, 1)],
    )
    for name, rows in {
        "users": [user(2)],
        "products": [product(2)],
        "carts": [make_cart(2, 2, 2)],
    }.items():
        landed.add(name, rows)
    jobs.daily_run(spark, landed.folder, warehouse)
    files_before = {
        path
        for subdir in ("tables", "cleaned")
        for path in (tmp_path / "warehouse" / subdir).rglob("*")
    }

    for job in (
        jobs.user_spend_report,
        jobs.category_sales_report,
        jobs.cuisine_summary,
        jobs.city_summary,
    ):
        job(spark, landed.folder, warehouse)
    jobs.transform_users(spark, landed.folder, warehouse)
    report = jobs.daily_run_reports(
        spark, str(tmp_path / "no pages"), warehouse, str(tmp_path / "out")
    )
    assert collect_rows(report, "report", "user_id", "city", "category", "amount") == [
        ("category", None, None, "", 60.5),
        *(("user", 1, city, None, 60.5) for city in reversed(cities)),
    ]
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "user_summary.csv",
        "category_summary.csv",
    }
    assert {
        path
        for subdir in ("tables", "cleaned")
        for path in (tmp_path / "warehouse" / subdir).rglob("*")
    } == files_before


def test_quarantine_replay_matches_fresh_run_without_reading_api_pages(
    spark, landed, warehouse, tmp_path
):
    unbranded = {
        key: value for key, value in make_product_payload(2).items() if key != "brand"
    }
    products = [
        make_product_payload(1, brand=None),
        unbranded,
        make_product_payload(3, price=5),
    ]
    products += [
        make_product_payload(4, brand=7, price=60),
        make_product_payload(5, price=True),
    ]
    carts = [
        make_cart_payload(1, 1, price=10.5),
        make_cart_payload(1, 2, price=70),
        make_cart_payload(2, 1),
        make_cart_payload(2, 1, price=100),
    ]
    land_api_pages(
        landed, users=[person(1), person(2, "")], products=products, carts=carts
    )
    jobs.daily_run(spark, landed.folder, warehouse)
    fresh_warehouse = warehouse.annex("fresh")
    relaxed_resources = with_relaxed_specs(
        daily.DAILY_RESOURCES, EXAMPLES / "relaxed_specs.toml"
    )
    run_plan([*relaxed_resources, *daily.DAILY_SUMMARIES], landed, fresh_warehouse)

    assert collect_rows(
        jobs.quarantine_replay(spark, str(tmp_path / "no pages"), warehouse)
    ) == [
        ("carts_table", 1, 4, 461, 2, 0),
        ("category_summary_table", 0, 1, 241, None, None),
        ("products_table", 0, 2, 121, 3, 2),
        ("user_summary_table", 1, 2, 300.5, None, None),
        ("users_table", 1, 2, 60, 1, 0),
    ]
    second_replay = jobs.quarantine_replay(spark, str(tmp_path / "no pages"), warehouse)
    assert second_replay.filter(
        "released_items > 0 OR rows_before != row_count"
    ).isEmpty()
    assert tables(warehouse) == tables(fresh_warehouse)
    rejects = jobs.daily_run_rejects(spark, landed.folder, warehouse)
    assert collect_rows(rejects, "reason", "items") == [
        ("invalid: brand", 1),
        ("invalid: price", 1),
    ]


def test_summary_run_diff_matches_diff_of_reference_queries(
    spark, sample_dir, warehouse, tmp_path
):
    next_day_dir = shutil.copytree(
        sample_dir, tmp_path / "next", copy_function=shutil.copyfile
    )
    shutil.copyfile(
        Path(sample_dir, "api_pages_next.parquet"), next_day_dir / "api_pages.parquet"
    )
    rows_by_key = defaultdict(lambda: ([], []))
    for run_index, data_dir in enumerate([sample_dir, next_day_dir]):
        for name, key, value_columns in [
            (
                "user",
                "user_id",
                ["total_items", "total_spent", "first_name", "age", "city"],
            ),
            ("category", "category", ["items_sold", "total_sales"]),
        ]:
            for key_value, *row in collect_rows(
                run_reference_query(data_dir, f"{name}_summary"), key, *value_columns
            ):
                rows_by_key[name, str(key_value)][run_index].append(tuple(row))
    expected = [
        (
            *key,
            "changed" if old and new else "added" if new else "removed",
            len(old),
            len(new),
        )
        + tuple(
            rows[0][column_index] if rows else None
            for column_index in range(2)
            for rows in (old, new)
        )
        for key, (old, new) in sorted(rows_by_key.items())
        if Counter(old) != Counter(new)
    ]
    assert {row[2] for row in expected} == {"added", "removed", "changed"}
    assert collect_rows(jobs.summary_run_diff(spark, sample_dir, warehouse)) == expected
    assert collect_rows(warehouse.table("user_summary_table")) == collect_rows(
        run_reference_query(sample_dir, "user_summary")
    )
    assert compare_runs(warehouse, warehouse).isEmpty()


def test_cli_validates_and_runs_plan_from_files(spark, landed, tmp_path):
    plan_dir = shutil.copytree(EXAMPLES / "recipe_authors", tmp_path / "plan")
    recipe = {
        "id": 1,
        "name": "Soup",
        "difficulty": "easy",
        "cuisine": "Thai",
        "userId": 1,
    }
    land_api_pages(
        landed,
        users=[person(1)],
        recipes=[
            recipe,
            recipe | {"cuisine": "thai", "userId": 2},
            recipe | {"id": "1"},
        ],
    )
    location_args = [
        "--landing",
        landed.folder,
        "--warehouse",
        str(tmp_path / "store"),
        "--namespace",
        "own_plan",
    ]
    args = cli.build_parser().parse_args(
        ["plan_from_sql_files", "--plan-folder", str(plan_dir), *location_args]
    )

    plan_toml = (plan_dir / "plan.toml").read_text()
    (plan_dir / "plan.toml").write_text(
        plan_toml.replace("carts_table", "orders_table")
    )
    with pytest.raises(ValueError, match="orders_table"):
        cli.run(spark, args)
    assert not (tmp_path / "store").exists()

    (plan_dir / "plan.toml").write_text(plan_toml)
    columns = "id AS recipe_id, name, difficulty, lower(cuisine) AS cuisine, userId AS user_id"
    (plan_dir / "recipe_rows.sql").write_text(
        f"SELECT {columns} FROM IDENTIFIER(:records)"
    )
    cli.run(spark, args)
    assert collect_rows(spark.table("own_plan.recipe_authors_table")) == [
        ("thai", "easy", 2, 2, 1, 0)
    ]
