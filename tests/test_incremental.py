"""Incremental loads must give the same result regardless of how changes are batched, ordered or duplicated."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_frames_equal,
    make_timestamp,
    make_cart,
    product,
    collect_rows,
    read_shuffled_half,
    run_reference_query,
    user,
)
from tillhouse.estimates.jobs import approx_rolling_buyers
from tillhouse.incremental import history, jobs, tables
from tillhouse.incremental.merging import TotalsTable
from tillhouse.incremental.progress import DATES_PER_BATCH, Progress

INPUTS = {
    jobs.incremental_fetch: ["cart_changes"],
    jobs.users_upsert: ["users", "user_changes"],
    jobs.carts_merge: ["carts", "cart_changes"],
    jobs.user_summary_refresh: ["carts", "cart_changes"],
    jobs.category_summary_refresh: ["carts", "products", "product_changes"],
    jobs.carts_append_by_day: ["carts"],
    approx_rolling_buyers: ["carts"],
}

EARLY = make_timestamp(days=1)
LATE = make_timestamp(days=400)


def make_change(day, landed=EARLY, **fields):
    return {"modified_at": make_timestamp(days=day), "fetched_at": landed, **fields}


@pytest.mark.parametrize("job", INPUTS)
def test_two_shuffled_batches_match_single_batch(
    spark, small_sample_dir, landed, warehouse, job
):
    for half in range(2):
        for name in INPUTS[job]:
            landed.add(name, read_shuffled_half(small_sample_dir, name, half))
        result = job(spark, landed.folder, warehouse)
    has_reference_sql = job is not approx_rolling_buyers
    assert_frames_equal(
        result,
        (
            run_reference_query(small_sample_dir, job.__name__)
            if has_reference_sql
            else job(spark, small_sample_dir)
        ),
    )


def test_checkpoint_skips_processed_files_and_retries_failed_files(landed, warehouse):
    batches = []

    def process_batch(batch_df):
        batches.append(collect_rows(batch_df, "id"))
        if len(batches) == 3:
            raise OSError("a crash made up for the test")

    checkpoint = Progress(landed, warehouse, "job")
    landed.add("user_changes", [user(1, fetched_at=make_timestamp(days=9_999))])
    checkpoint.take_by_landing_time("user_changes", process_batch)
    landed.add(
        "user_changes",
        [
            user(2 + day // DATES_PER_BATCH, fetched_at=make_timestamp(days=day))
            for day in range(93)
        ],
    )
    with pytest.raises(Exception, match="made up"):
        checkpoint.take_by_landing_time("user_changes", process_batch)
    for _ in range(2):
        checkpoint.take_by_landing_time("user_changes", process_batch)
    assert batches == [[(1,)], *[[(2,)] * DATES_PER_BATCH, [(3,)]] * 2]


def test_late_stale_change_does_not_overwrite_or_restore_user(spark, landed, warehouse):
    landed.add(
        "users", [user(1, 10), user(2, 20), user(3, 29), user(3, 30), user(None)]
    )
    changes = [
        user(1, None, **make_change(5)),
        user(2, **make_change(5, deleted=True)),
        user(4, 40, **make_change(5)),
    ]
    landed.add("user_changes", changes)
    first_df = jobs.users_upsert(spark, landed.folder, warehouse)
    assert collect_rows(first_df, "user_id", "age") == [(1, None), (3, 30), (4, 40)]

    tied_change = user(4, 41, **make_change(5, LATE))
    landed.add(
        "user_changes",
        [
            user(1, 11, **make_change(4, LATE)),
            user(2, 21, **make_change(4, LATE)),
            tied_change,
            tied_change,
        ],
    )
    second_df = jobs.users_upsert(spark, landed.folder, warehouse)
    expected = [
        (1, None, make_timestamp(days=5)),
        (3, 30, None),
        (4, 41, make_timestamp(days=5)),
    ]
    assert collect_rows(second_df, "user_id", "age", "modified_at") == expected


@pytest.fixture
def edited_carts(landed):
    landed.add(
        "carts",
        [
            make_cart(1, 7, 1, 2, 3),
            make_cart(2, 8, 1),
            make_cart(3, 9, 1),
            make_cart(4, 9, 1),
            make_cart(4, 9, (1, 0, 60)),
        ],
    )
    changes = [
        make_cart(1, 8, (5, 2, 70), (6, 1, 5), **make_change(5)),
        make_cart(2, None, products=None, **make_change(5, deleted=True)),
        make_cart(3, 9, (1, 1, 50), **make_change(5, LATE)),
        make_cart(1, 7, 9, **make_change(4, LATE)),
        make_cart(4, 9, (1, -1, 60), **make_change(6, LATE)),
    ]
    landed.add("cart_changes", changes * 2)
    return landed.folder


def test_cart_update_replaces_all_line_items(spark, edited_carts, warehouse):
    expected = [
        (1, 1, 8, 5, 2, 70, 140),
        (1, 2, 8, 6, 1, 5, 140),
        (4, 1, 9, 1, 1, 60, 60),
    ]
    for _ in range(2):
        assert (
            collect_rows(jobs.carts_merge(spark, edited_carts, warehouse)) == expected
        )
    assert collect_rows(
        tables.get_rejected_cart_changes_table(warehouse).read(), "id"
    ) == [(4,)]


def test_reassigned_cart_counts_only_for_new_user(spark, edited_carts, warehouse):
    for _ in range(2):
        assert collect_rows(
            jobs.user_summary_refresh(spark, edited_carts, warehouse)
        ) == [(8, 1, 3, 140), (9, 1, 1, 60)]


def test_past_sales_use_latest_category_despite_duplicate_or_out_of_order_changes(
    spark, landed, warehouse
):
    landed.add("carts", [make_cart(1, 7, (2, 1, 10)), make_cart(2, 7, (2, 5, 10))])
    landed.add(
        "products",
        [product(1, 60, "old"), product(2, 10, "cheap"), product(3, 60, "gone")],
    )
    latest_changes = [
        product(1, category="new", **make_change(2)),
        product(2, 99, "cheap", **make_change(2)),
    ]
    latest_changes.append(product(3, None, **make_change(2)))
    landed.add("product_changes", latest_changes)
    assert collect_rows(
        jobs.category_summary_refresh(spark, landed.folder, warehouse)
    ) == [("cheap", 0, 0), ("new", 0, 0)]

    landed.add("carts", [make_cart(1, 7, (1, 2, 60))])
    landed.add(
        "product_changes",
        [product(1, category="between", **make_change(1)), *latest_changes],
    )
    summary_df = jobs.category_summary_refresh(spark, landed.folder, warehouse)
    assert collect_rows(summary_df) == [("cheap", 1, 10), ("new", 2, 120)]


def test_recovers_from_failure_between_merge_and_totals_update(
    spark, edited_carts, warehouse, monkeypatch
):
    original_add = TotalsTable.add

    def fail_after_initial_batch(table, batch_no, amounts):
        if batch_no:
            raise OSError("a crash made up for the test")
        original_add(table, batch_no, amounts)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(TotalsTable, "add", fail_after_initial_batch)
        jobs.user_summary_refresh(spark, edited_carts, warehouse)
    assert collect_rows(jobs.user_summary_refresh(spark, edited_carts, warehouse)) == [
        (8, 1, 3, 140),
        (9, 1, 1, 60),
    ]


def test_daily_fetches_produce_same_run_log_as_single_fetch(spark, landed, warehouse):
    def make_batch(fetched_day, *modified_days):
        return [
            make_cart(
                1, 1, **make_change(modified_day, make_timestamp(days=fetched_day))
            )
            for modified_day in modified_days
        ]

    first_batch = make_batch(10, 8, 9)
    for batch in (
        first_batch + first_batch,
        make_batch(11, 9),
        make_batch(11, 10) + make_batch(14, 2),
        [],
    ):
        landed.add("cart_changes", batch)
        runs_df = jobs.incremental_fetch(spark, landed.folder, warehouse)
    assert collect_rows(runs_df) == collect_rows(
        jobs.incremental_fetch(spark, landed.folder)
    )
    assert collect_rows(runs_df) == [
        (make_timestamp(days=10).date(), None, 2, 0, make_timestamp(days=9)),
        (
            make_timestamp(days=11).date(),
            make_timestamp(days=9),
            1,
            1,
            make_timestamp(days=10),
        ),
        (
            make_timestamp(days=14).date(),
            make_timestamp(days=10),
            0,
            1,
            make_timestamp(days=10),
        ),
    ]
    stored_df = spark.read.parquet(warehouse.path("cart_feed/changes"))
    assert collect_rows(stored_df.filter("is_late = 'true'"), "modified_at") == [
        (make_timestamp(days=2),),
        (make_timestamp(days=9),),
    ]


def test_scd2_versions_open_on_value_change_and_close_on_delete(
    landed, many_partitions
):
    changes = [
        product(1, 60, **make_change(1)),
        product(1, 99, **make_change(2)),
        product(1, None, **make_change(2)),
        product(1, None, **make_change(3)),
        product(1, **make_change(4, deleted=True)),
        product(1, None, **make_change(5)),
        product(2, **make_change(1, deleted=True)),
    ]
    products_df = landed.add("products", [product(1)])
    versions_df = history.build_product_history(
        products_df, landed.add("product_changes", changes * 2)
    )
    assert collect_rows(
        versions_df, "version_no", "price", "valid_from", "valid_to"
    ) == [
        (1, 60, None, make_timestamp(days=2)),
        (2, None, make_timestamp(days=2), make_timestamp(days=4)),
        (3, None, make_timestamp(days=5), None),
    ]


def test_appending_new_date_does_not_rewrite_earlier_partitions(
    spark, landed, warehouse
):
    def load_days(*days):
        landed.add(
            "carts",
            [
                make_cart(1, 7, 1, fetched_at=make_timestamp(days=day, hours=23))
                for day in days
            ],
        )
        stored_df = jobs.carts_append_by_day(spark, landed.folder, warehouse)
        return stored_df, [
            path
            for path in stored_df.inputFiles()
            if str(make_timestamp(days=0).date()) in path
        ]

    _, initial_files = load_days(0, 1)
    stored_df, files_after_append = load_days(1, 2)
    assert initial_files and initial_files == files_after_append
    assert [
        total for _, total in collect_rows(stored_df, "load_date", "total_cart_value")
    ] == [60, 120, 120, 60]

    files_before_reload = set(stored_df.inputFiles())
    rows = collect_rows(stored_df)
    reloaded_df = jobs.carts_append_by_day(
        spark, landed.folder, warehouse, reload_date=str(make_timestamp(days=0).date())
    )
    assert (
        files_before_reload - set(reloaded_df.inputFiles()) == set(initial_files)
        and collect_rows(reloaded_df) == rows
    )


def test_snapshots_preserve_history_without_duplicate_dates(spark, landed, warehouse):
    landed.add("products", [product(1)])
    for days in ([0, 1], [1, 3], []):
        landed.add(
            "carts",
            [make_cart(1, 7, 1, fetched_at=make_timestamp(days=day)) for day in days],
        )
        snapshots_df = jobs.category_summary_history(spark, landed.folder, warehouse)
    assert [
        items for _, items in collect_rows(snapshots_df, "run_date", "items_sold")
    ] == [1, 3, 3, 4]
