"""Tests for the business rules in the transforms, summaries and reports."""

from __future__ import annotations

from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import array, struct

from tests.support import (
    make_cart,
    create_df,
    get_physical_plan,
    product,
    collect_rows,
    user,
)
from tillhouse.functions.money import exact_amount, exact_total
from tillhouse.functions.text import extract_street_name
from tillhouse.shop import records, reports, summaries, transforms


def test_extract_street_name_returns_last_word_with_street_suffix(spark):
    matches = {
        "626 Main Street": "Main Street",
        "4 Old Vero Street": "Vero Street",
        "4\nVero  Street": "Vero  Street",
    }
    non_matches = [
        "Vero Street",
        " Vero Street",
        "4 Vero street",
        "4 7th Street",
        "4 Vero Road",
        "4 Vero Street\n",
        "",
    ]
    expected = matches | dict.fromkeys([*non_matches, "a " * 50_000], "")
    assert (
        dict(
            collect_rows(
                create_df(spark, "line string", zip(expected)).select(
                    "line", extract_street_name("line")
                )
            )
        )
        == expected
    )


def test_one_invalid_line_invalidates_cart(landed):
    incomplete_carts = [
        make_cart(2, None, 1),
        make_cart(None, 1, 1),
        make_cart(3, 1, products=None),
        make_cart(4, 1, products=[None]),
    ]
    invalid_line_carts = [
        make_cart(5, 1, 1, line) for line in [(2, 0, 60), (None, 1, 60), (1, 1, 0)]
    ]
    carts = landed.add(
        "carts",
        [make_cart(0, 1), make_cart(1, 1, 1), *incomplete_carts, *invalid_line_carts],
    )
    assert collect_rows(records.valid_carts(carts), "cart_id") == [(0,), (1,)]
    assert carts.filter(~records.is_valid_cart()).count() == 7


def test_cart_total_sums_lines_above_price_threshold_but_keeps_all_lines_for_cart_id(
    landed,
):
    carts = [
        make_cart(1, 7, (1, 2, "60.5"), (2, 1, 50)),
        make_cart(1, 8, (3, 1, 10)),
        make_cart(2, 7, (2, 9, 50)),
        make_cart(3, 7),
    ]
    assert collect_rows(transforms.cart_line_rows(landed.add("carts", carts))) == [
        (1, 7, 1, 2, Decimal("60.5"), 121),
        (1, 7, 2, 1, 50, 121),
        (1, 8, 3, 1, 10, 121),
    ]


def test_amounts_preserve_nine_decimal_places(spark):
    prices = ["50.000000001", "123456789012345.123456789", "3" * 29 + ".000000001"]
    lines = create_df(
        spark,
        "quantity bigint, price decimal(38,9)",
        [(3, Decimal(price)) for price in prices],
    )
    total = exact_total(array(struct("*")), lines.schema["price"].dataType)
    with localcontext(prec=38):
        assert collect_rows(lines.select(exact_amount(lines), total)) == [
            (3 * Decimal(price),) * 2 for price in prices
        ]


def test_user_summary_counts_each_cart_once_and_preserves_duplicate_users(landed):
    users = transforms.user_rows(
        landed.add("users", [user(7), user(7, city=None), user(8), user(9)])
    )
    carts = [
        make_cart(1, 7, (1, 2, 60), (2, 5, 10)),
        make_cart(1, 8, (3, 1, 10)),
        make_cart(2, 7, 1),
        make_cart(3, 99, 1),
    ]
    summary = summaries.summarize_users(
        users, transforms.cart_line_rows(landed.add("carts", carts))
    )
    assert collect_rows(summary, "user_id", "city", "total_spent", "total_items") == [
        (7, "Tarn", 180, 8),
        (7, None, 180, 8),
        (8, "Tarn", 120, 1),
    ]


def test_category_summary_uses_prices_paid_and_lists_categories_without_sales(landed):
    products = [
        product(1),
        product(1),
        product(2, 50, "cheap"),
        product(3, category="Tea "),
    ]
    lines = transforms.cart_line_rows(
        landed.add("carts", [make_cart(1, 7, (1, 3, 10), (2, 1, 90))])
    )
    summary = summaries.summarize_categories(
        transforms.product_rows(landed.add("products", products)), lines
    )
    assert collect_rows(summary) == [("Tea ", 0, 0), ("tea", 6, 60)]


@pytest.mark.parametrize(
    "bins",
    [
        {22: 20, 29: 25, 42: 40},
        {20: 20, 69: 60, 70: 60},
        {18: 0, 77: 60},
        {1: 0, 100: 80},
        {30: 30},
        {19: 0, 61: 60},
    ],
)
def test_ages_use_at_most_five_bins_with_round_boundaries(spark, bins):
    assert (
        dict(
            collect_rows(
                reports.with_bins(
                    create_df(spark, "age bigint", zip(bins)), "age", "bin", 5
                )
            )
        )
        == bins
    )


def test_scans_use_predicate_pushdown_and_column_pruning(landed):
    assert "GreaterThan(price,50.00)" in get_physical_plan(
        transforms.product_rows(landed.table("products"))
    )
    plan = get_physical_plan(
        records.current_users(landed.table("users"), "address.city")
    )
    assert (
        "ReadSchema: struct<record_no:bigint,id:bigint,address:struct<city:string>>"
        in plan
    )
