"""Test price outlier detection on duplicate and edge-case rows, and check its shuffle volume."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_frames_equal,
    make_timestamp,
    make_cart,
    collect_rows,
    shuffled_rows,
    run_reference_query,
)
from tillhouse.analytics import jobs, prices


def test_non_outlier_lines_of_best_sellers_are_not_shuffled(
    spark, landed, settings, tmp_path
):
    # Simulate a large catalogue: the threshold is too low to broadcast the medians of all products.
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    carts = [
        make_cart(cart_id, 7, *range(cart_id % 60, 600, 60))
        for cart_id in range(10_000)
    ]
    landed.add("carts", [*carts, *carts[:3], make_cart(1, 7, (5, 1, 181))])
    with shuffled_rows(spark, tmp_path) as rows_per_task:
        outliers = collect_rows(
            jobs.line_price_outliers(spark, landed.folder),
            "product_id",
            "price",
            "median_price",
        )
    assert outliers == [(5, 181, 60)]
    assert sum(rows_per_task) < 2 * len(carts)


@pytest.mark.parametrize(("best_sellers", "broadcast_limit"), [(1, "-1"), (100, "10m")])
def test_duplicates_count_once_for_best_sellers_and_other_products(
    spark, landed, settings, monkeypatch, best_sellers, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(prices, "BUSY_KEYS", best_sellers)
    normal_carts = [make_cart(1, 7, 1, 1, 2, created_at=None) for _ in range(4)] + [
        make_cart(2, 7, (1, 1, 20), (1, 1, 180), 3, 3, 3)
    ]
    # Without deduplication, these lines would shift both medians and product 3 would reach the minimum line count.
    outlier_cart = make_cart(
        1, 8, (1, 1, "180.01"), (2, 1, "19.99"), (3, 1, 999), (1, 1, "180.01")
    )
    invalid_carts = [
        make_cart(None, 7, (1, 1, 999)),
        make_cart(3, None, (1, 1, 999)),
        make_cart(4, 7, (1, 1, 999), (None, 1, 60)),
    ]
    empty_carts = [make_cart(5, 7, products=lines) for lines in (None, [], [None])]
    landed.add("carts", [*normal_carts, *invalid_carts, *empty_carts, outlier_cart])
    landed.add(
        "carts", [normal_carts[0], *invalid_carts, *empty_carts, *[outlier_cart] * 20]
    )
    outliers = jobs.line_price_outliers(spark, landed.folder).toArrow()
    assert collect_rows(outliers, "line_no", "product_id", "median_price") == [
        (1, 1, 60),
        (2, 2, 60),
        (4, 1, 60),
    ]
    assert_frames_equal(
        outliers, run_reference_query(landed.folder, "line_price_outliers")
    )


def test_distinct_rows_with_same_record_number_are_not_deduplicated(spark, landed):
    cart = make_cart(1, 7, (1, 1, 999), 1, 1)
    cart_without_record_no = {**cart, "record_no": None}
    landed.add(
        "carts",
        [
            cart,
            {**cart, "fetched_at": make_timestamp(hours=1)},
            {**cart, "userid": 8},
            cart_without_record_no,
        ]
        * 2,
    )
    assert collect_rows(
        jobs.line_price_outliers(spark, landed.folder), "record_no"
    ) == [(cart["record_no"],)] * 3 + [(None,)]


def test_empty_input_returns_no_outliers(spark, landed):
    assert jobs.line_price_outliers(spark, landed.folder).count() == 0
