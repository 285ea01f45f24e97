"""Tests that compare approximate aggregates with exact results."""

from __future__ import annotations

from pyspark.sql.functions import lit

from tests.support import (
    make_timestamp,
    make_cart,
    query_reference_tables,
    collect_rows,
)
from tillhouse.estimates import jobs, sales


def assert_close(estimated, exact, key_count):
    assert [row[:key_count] for row in estimated] == [row[:key_count] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, exact_value in zip(
            estimated_row[key_count:], exact_row[key_count:], strict=True
        ):
            assert abs(estimate - exact_value) <= max(2, 0.05 * exact_value)


def generate_carts(spark, count, product_id_expr):
    """Generate carts in the same week, each with one line item, priced 101, 102 and so on."""
    line_expr = f"named_struct('id', {product_id_expr}, 'quantity', 1L, 'price', cast(101 + id AS decimal(12,2)))"
    carts = spark.range(count).selectExpr(
        "id", "id AS userid", f"array({line_expr}) AS products"
    )
    return carts.withColumn("created_at", lit(make_timestamp(days=1)))


def test_category_buyer_estimates_are_within_five_percent(spark, sample_dir):
    exact_sql = """
        SELECT category, date_trunc('month', sale_date)::DATE, count(DISTINCT user_id), count(DISTINCT cart_id)
        FROM sold_lines LEFT JOIN current_products USING (product_id) WHERE sale_date IS NOT NULL GROUP BY ALL
    """
    estimated = collect_rows(jobs.approx_category_buyers(spark, sample_dir))
    assert_close(
        estimated,
        query_reference_tables(sample_dir, exact_sql, "sold_lines", "current_products"),
        key_count=2,
    )


def test_rolling_buyer_estimates_are_within_five_percent(spark, sample_dir):
    exact_sql = """
        SELECT today, count(DISTINCT user_id) FILTER (sale_date = today) AS a,
               count(DISTINCT user_id) FILTER (sale_date > today - 28) AS b, count(DISTINCT user_id) AS c
        FROM (SELECT DISTINCT sale_date AS today FROM sold_lines) JOIN sold_lines ON sale_date <= today GROUP BY ALL
    """
    estimated = collect_rows(jobs.approx_rolling_buyers(spark, sample_dir))
    assert_close(
        estimated,
        query_reference_tables(sample_dir, exact_sql, "sold_lines"),
        key_count=1,
    )


def test_late_arriving_carts_are_merged_into_stored_sketches(spark, landed, warehouse):
    def make_purchase(user_id, created_day, fetched_day):
        return make_cart(
            1,
            user_id,
            1,
            created_at=make_timestamp(days=created_day),
            fetched_at=make_timestamp(days=fetched_day),
        )

    for batch in (
        [make_purchase(1, 0, 0), make_purchase(2, 1, 1)],
        [make_purchase(3, 0, 30), make_purchase(1, 30, 30)],
    ):
        landed.add("carts", batch)
        result = jobs.approx_rolling_buyers(spark, landed.folder, warehouse)
    counts = [row[1:] for row in collect_rows(result)]
    assert counts[:3] + counts[27:] == [
        (2, 2, 2),
        (1, 3, 3),
        (0, 3, 3),
        (0, 3, 3),
        (0, 1, 3),
        (0, 0, 3),
        (1, 1, 3),
    ]


def test_large_input_percentiles_are_within_rank_error_bound(spark):
    [(_, count, *values)] = collect_rows(
        sales.estimate_weekly_cart_percentiles(generate_carts(spark, 200_000, "id"))
    )
    assert count == 200_000
    for value, quantile in zip(values, sales.PERCENTILES.values()):
        assert (
            value % 1 == 0 and abs(int(value) - 100 - quantile * count) <= count / 1000
        )


def test_sample_percentiles_are_observed_values_within_rank_error_bound(
    spark, sample_dir
):
    exact_sql = """
        SELECT date_trunc('week', created_at)::DATE, list(spent ORDER BY spent)
        FROM dear_carts WHERE created_at IS NOT NULL GROUP BY ALL
    """
    values_by_week = dict(query_reference_tables(sample_dir, exact_sql, "dear_carts"))
    estimated = collect_rows(jobs.approx_cart_value_quantiles(spark, sample_dir))
    assert [row[:2] for row in estimated] == [
        (week, len(values)) for week, values in values_by_week.items()
    ]
    for week, count, *values in estimated:
        for value, quantile in zip(values, sales.PERCENTILES.values()):
            ranks = [
                rank
                for rank, cart_value in enumerate(values_by_week[week], 1)
                if cart_value == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 1000 + 1
            )


def test_finds_heavy_hitters_when_products_outnumber_counters(spark):
    product_id_expr = "CASE WHEN id % 500 = 1 THEN -2 WHEN id % 1010 = 3 THEN -3 WHEN id % 2 = 0 THEN -1 ELSE id END"
    heavy_hitters = collect_rows(
        sales.find_frequent_products(generate_carts(spark, 300_000, product_id_expr))
    )
    assert [
        (product_id, total_lines) for product_id, _, total_lines in heavy_hitters
    ] == [(-2, 300_000), (-1, 300_000)]
    assert all(
        abs(row[1] - exact_count) <= 300
        for row, exact_count in zip(heavy_hitters, (600, 150_000))
    )
