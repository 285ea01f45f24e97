"""Test reports against reference SQL on synthetic data with a hot key, nulls, ties, duplicates and extreme values.

Broadcast joins and partition coalescing are disabled so that the query plans match those on a large cluster.
"""

from __future__ import annotations

import random

import pytest

from tests.support import (
    LandingFolder,
    assert_frames_equal,
    make_timestamp,
    make_cart,
    product,
    run_reference_query,
    user,
)
from tillhouse.catalog import get_all_jobs, get_package_jobs

REPORT_JOBS = [
    *get_package_jobs("analytics"),
    "orphan_references",
    "repeated_id_report",
    "summary_reconciliation",
]

IDS = [1] * 7 + [None, 0, -1, 2**63 - 1, -(2**63), 2**53, 2**53 + 1, *range(2, 9)]
TEXTS = ["tea"] * 4 + [None, "", " ", " Tea", "TÉA", "téa", "null", 'a,"b"\n']
PRICES = ["0.01", "16.66", "50", "50", "50.01", "60", "60", "150", "9999999999.99"]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    landed = LandingFolder(spark, str(tmp_path_factory.mktemp("odd")))
    choice = random.Random(7).choice

    def random_timestamp():
        return make_timestamp(
            days=choice([0, 1, 6, 7, 8, 35, 36]), microseconds=choice([0, -1])
        )

    def random_product(**fields):
        return product(
            choice(IDS[:-1]),
            choice([*PRICES, None, "0"]),
            choice(TEXTS),
            brand=choice(TEXTS),
            **fields,
        )

    def random_cart():
        lines = [
            (choice(IDS), choice([1, 1, 2, 3, 2**31]), choice(PRICES))
            for _ in range(choice(range(4)))
        ]
        return make_cart(
            choice([choice(IDS), choice(range(99))]),
            choice(IDS),
            *lines,
            created_at=choice([random_timestamp()] * 9 + [None]),
        )

    carts = [random_cart() for _ in range(200)]
    ages = [None, 0, 1, 19, 20, 59, 60]
    landed.add("carts", carts + carts[:3] * 30)
    landed.add(
        "users",
        [
            user(
                choice(IDS[:-1]), choice(ages), city=choice(TEXTS), gender=choice(TEXTS)
            )
            for _ in range(40)
        ],
    )
    landed.add(
        "products", [random_product() for _ in range(40)] + [product(99, None, None)]
    )
    changes = [
        random_product(
            modified_at=random_timestamp(), deleted=choice([None, False, True])
        )
        for _ in range(60)
    ]
    landed.add("product_changes", changes * 2)
    return landed.folder


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_reference_sql_on_edge_cases(
    spark, odd_folder, settings, many_partitions, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = run_reference_query(odd_folder, name)
    assert len(expected) > 0
    assert_frames_equal(get_all_jobs()[name](spark, odd_folder), expected)
