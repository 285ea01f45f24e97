"""Tests for per-task row counts in the sales reports."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_frames_equal,
    make_cart,
    product,
    shuffled_rows,
    run_reference_query,
)
from tillhouse import session
from tillhouse.analytics import jobs, sales


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("buyers", [500, 3_000])
def test_brand_rollup_bounds_rows_per_task_as_buyer_count_grows(
    spark, landed, tmp_path, monkeypatch, buyers
):
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(sales, "BUSY_BUYER_LINES", 50)
    groups = [
        (category, brand)
        for category in ("tea", None)
        for brand in ("Joro", "Vero", None)
    ]
    landed.add(
        "products",
        [product(i, 60, group[0], brand=group[1]) for i, group in enumerate(groups)],
    )
    # Buyer 0 is a hot key (a guest account with half of all carts), and product 6 is missing from the products table.
    cart_buyers = enumerate([*range(1, buyers + 1), *[0] * buyers])
    landed.add(
        "carts", [make_cart(i, buyer, i % 7, i % 5, i % 3) for i, buyer in cart_buyers]
    )
    with shuffled_rows(spark, tmp_path) as rows_per_task:
        rollup = jobs.category_brand_rollup(spark, landed.folder).toArrow()
    assert_frames_equal(
        rollup, run_reference_query(landed.folder, "category_brand_rollup")
    )
    assert 0 < max(rows_per_task) <= 500
