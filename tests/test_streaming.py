"""A stream's result must not depend on batch boundaries, the order of landing, or a crash."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_frames_equal,
    make_timestamp,
    make_cart,
    make_api_page,
    product,
    query,
    make_raw_record,
    collect_rows,
    read_shuffled_half,
    shuffled_rows,
    run_reference_query,
)
from tillhouse.storage.batch_tables import UpsertTable
from tillhouse.streaming import activity, jobs

# Each job's streamed tables and its static ones.
INPUTS = {
    jobs.stream_page_ingest: (["api_pages"], []),
    jobs.stream_carts_etl: (["raw_records"], []),
    jobs.stream_reject_alerts: (["raw_records"], []),
    jobs.stream_products_upsert: (["product_changes"], ["products"]),
    jobs.stream_user_summary: (["carts"], ["users"]),
    jobs.stream_category_windows: (["carts"], ["products"]),
    jobs.stream_cart_dedupe: (["carts"], []),
    jobs.stream_cart_edits: (["carts", "cart_changes"], []),
    jobs.stream_shopping_sessions: (["carts"], []),
}


@pytest.mark.parametrize("job", INPUTS)
def test_two_shuffled_deliveries_give_the_result_of_one(
    spark, small_sample_dir, landed, warehouse, job
):
    streamed, static = INPUTS[job]
    for name in static:
        landed.add(name, query(small_sample_dir, f"FROM {name}"))
    for half in range(2):
        for name in streamed:
            landed.add(name, read_shuffled_half(small_sample_dir, name, half))
        result = job(spark, landed.folder, warehouse)
    assert_frames_equal(result, run_reference_query(small_sample_dir, job.__name__))


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_user_summary,
        jobs.stream_category_windows,
        jobs.stream_shopping_sessions,
    ],
)
def test_a_crash_after_a_write_doubles_nothing(
    spark, small_sample_dir, landed, warehouse, monkeypatch, job
):
    upsert = UpsertTable.upsert

    def write_and_crash(*arguments):
        upsert(*arguments)
        raise OSError("a crash made up for the test")

    carts = query(small_sample_dir, "FROM carts")
    for name in INPUTS[job][1]:
        landed.add(name, query(small_sample_dir, f"FROM {name}"))
    landed.add("carts", carts[:500])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(UpsertTable, "upsert", write_and_crash)
        job(spark, landed.folder, warehouse)
    landed.add("carts", carts[500:])
    assert_frames_equal(
        job(spark, landed.folder, warehouse),
        run_reference_query(small_sample_dir, job.__name__),
    )


def test_a_running_stream_drops_copies_but_keeps_carts_that_differ_only_in_nulls(
    landed, warehouse
):
    no_values = dict.fromkeys(["id", "quantity", "price"])
    stream = activity.distinct_carts(landed.stream("carts"), warehouse)
    running = stream.start(every="100 milliseconds")
    try:
        for _ in range(2):
            landed.add(
                "carts",
                [
                    make_cart(1, 7, products=lines)
                    for lines in (None, [], [None], [no_values])
                ]
                * 50,
            )
            running.processAllAvailable()
    finally:
        running.stop()
    assert collect_rows(stream.result(), "line_count") == [(0,), (1,), (1,), (None,)]


def test_a_late_cart_joins_two_sessions(spark, landed, warehouse):
    def sessions_after(*minutes):
        landed.add(
            "carts",
            [
                make_cart(1, 7, created_at=make_timestamp(minutes=minute))
                for minute in minutes
            ],
        )
        return collect_rows(
            jobs.stream_shopping_sessions(spark, landed.folder, warehouse),
            "session_start",
            "cart_count",
        )

    assert sessions_after(0, 60, 90.01) == [
        (make_timestamp(minutes=minute), 1) for minute in (0, 60, 90.01)
    ]
    assert sessions_after(30) == [
        (make_timestamp(minutes=0), 3),
        (make_timestamp(minutes=90.01), 1),
    ]


def test_a_new_cart_rewrites_only_the_sessions_near_it(spark, landed, warehouse):
    for hours in (range(0, 600, 3), [300.25]):
        landed.add(
            "carts",
            [make_cart(1, 7, created_at=make_timestamp(hours=hour)) for hour in hours],
        )
        sessions = jobs.stream_shopping_sessions(spark, landed.folder, warehouse)
    written = spark.read.parquet(warehouse.path("streamed/sessions")).filter(
        "batch_no = 1"
    )
    assert sessions.count() == 200 and collect_rows(
        written, "session_start", "cart_count"
    ) == [(make_timestamp(hours=300), 2)]


def make_single_line_cart(price, quantity=1):
    return make_raw_record(
        "carts",
        {
            "id": 1,
            "userId": 7,
            "products": [{"id": 1, "quantity": quantity, "price": price}],
        },
    )


@pytest.mark.parametrize(
    ("job", "side_table", "taken", "set_aside"),
    [
        (
            jobs.stream_page_ingest,
            "quarantine/pages",
            [make_api_page("users", 0, [{}])],
            [
                make_api_page("users", 1, [{}], http_status=500),
                make_api_page("users", 2, None, body="{"),
            ],
        ),
        (
            jobs.stream_carts_etl,
            "quarantine/carts",
            [make_single_line_cart(2e28)],
            [make_single_line_cart(60), make_single_line_cart(2e28, 5)],
        ),
        (
            jobs.stream_products_upsert,
            "quarantine/product_changes",
            [product(1)],
            [product(1, None), product(None)],
        ),
        (
            jobs.stream_category_windows,
            "streamed/late_carts",
            [make_cart(1, 7, 1, fetched_at=make_timestamp(hours=24))],
            [
                make_cart(2, 7, 1, fetched_at=make_timestamp(hours=24, seconds=1)),
                make_cart(3, 7, 1, created_at=None),
            ],
        ),
    ],
)
def test_what_a_stream_cannot_use_is_set_aside_unchanged(
    spark, landed, warehouse, job, side_table, taken, set_aside
):
    [source], _ = INPUTS[job]
    expected = landed.add(source, set_aside).toArrow()
    landed.add(source, taken)
    assert job(spark, landed.folder, warehouse).count() == 1
    assert collect_rows(
        spark.read.parquet(warehouse.path(side_table)), *expected.column_names
    ) == collect_rows(expected)


def test_an_edit_matches_from_the_purchase_to_an_hour_later_even_if_it_lands_first(
    spark, landed, warehouse
):
    edits = [
        make_cart(1, 7, modified_at=make_timestamp(minutes=50, seconds=delay))
        for delay in (-0.5, 0, 1.9, 3600, 3600.5)
    ]
    landed.add("cart_changes", edits * 2)
    jobs.stream_cart_edits(spark, landed.folder, warehouse)
    landed.add(
        "carts",
        [
            make_cart(1, None, created_at=make_timestamp(minutes=50)),
            make_cart(1, 7, created_at=None),
        ]
        * 2,
    )
    assert collect_rows(
        jobs.stream_cart_edits(spark, landed.folder, warehouse), "seconds_after"
    ) == [(0,), (1,), (3600,)]


def test_a_change_is_sent_to_six_lanes_and_a_burst_of_carts_stays_spread(
    spark, landed, warehouse, tmp_path
):
    carts, changes = 400, 50
    landed.add("carts", [make_cart(2, 7) for _ in range(carts)])
    landed.add("cart_changes", [make_cart(cart_id, 7) for cart_id in range(changes)])
    with shuffled_rows(spark, tmp_path) as per_task:
        matches = jobs.stream_cart_edits(spark, landed.folder, warehouse)
    assert matches.count() == carts
    to_drop_copies = carts + changes
    to_join = carts + 6 * changes
    assert sum(per_task) <= to_drop_copies + to_join
    assert max(per_task) < 0.75 * carts


def test_edits_match_once_at_every_slot_edge_among_nulls_and_copies(
    spark, landed, warehouse
):
    moments = [
        make_timestamp(minutes=minute, microseconds=off)
        for minute in range(0, 151, 30)
        for off in (-1, 0, 1)
    ] + [None]
    users = [None, *range(7)]
    carts = [
        make_cart(key, user, created_at=moment)
        for moment in moments
        for key in (1, None)
        for user in users
    ]
    changes = [
        make_cart(key, 7, modified_at=moment, deleted=deleted)
        for moment in moments
        for key, deleted in ((1, True), (1, False), (1, None), (2, True), (None, True))
    ]
    for new_carts, new_changes in (
        (carts[::2] * 2, changes[::3] * 2),
        (carts, changes),
    ):
        landed.add("carts", new_carts)
        landed.add("cart_changes", new_changes)
        matches = jobs.stream_cart_edits(spark, landed.folder, warehouse)
        assert_frames_equal(
            matches, run_reference_query(landed.folder, "stream_cart_edits")
        )
