"""Test joins, running totals and rankings against pure Python on skewed data (one key has about half the rows)."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import create_df, get_physical_plan, collect_rows
from tillhouse.operators import joins, ranking, running

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = random.Random(1)
ROWS = [
    (number, _random.choice([1, 1, 1, 2, 3, None]), _random.randrange(40))
    for number in range(300)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "number int, key int, value int", ROWS)


def get_values_for_key(key, end=len(ROWS)):
    return [value for _, row_key, value in ROWS[:end] if row_key == key]


def test_running_aggregates_carry_across_range_blocks(rows):
    blocks_df = running.with_range_blocks(rows, "key", "number")
    assert blocks_df.filter("key = 1").select("block").distinct().count() > 2
    result = running.with_running_aggregates(
        blocks_df, ["key"], ["number"], {"sum": col("value")}, {"max": col("value")}
    )
    assert collect_rows(result, "number", "sum", "max") == [
        (
            number,
            sum(get_values_for_key(key, number)),
            max(get_values_for_key(key, number), default=None),
        )
        for number, key, _ in ROWS
    ]


def test_medians_are_exact(rows):
    expected = [
        (key, len(get_values_for_key(key)), statistics.median(get_values_for_key(key)))
        for key in (1, 2, 3, None)
    ]
    assert collect_rows(ranking.medians(rows, ["key"], "value")) == expected


def test_medians_support_frequency_weights(spark):
    weighted_rows = [(1, 10, 2), (1, 10, 1), (1, 20, 1), (1, 90, 2), (1, None, 9)]
    weighted_df = create_df(spark, "key int, value int, times int", weighted_rows)
    assert collect_rows(ranking.medians(weighted_df, ["key"], "value", "times")) == [
        (1, 6, 15)
    ]


def test_top_n_per_group_includes_ties(rows):
    ranks = [
        (number, 1 + sum(other > value for other in get_values_for_key(key)))
        for number, key, value in ROWS
    ]
    result = ranking.top_n_with_ties(rows, ["key"], "value", 5, "rank")
    assert collect_rows(result, "number", "rank") == [
        (number, rank) for number, rank in ranks if rank <= 5
    ]


def test_quantile_scores_reflect_fraction_of_smaller_values(rows):
    result = ranking.with_quantile_scores(rows, {"score": col("value")}, 7)
    assert collect_rows(result, "number", "score") == [
        (number, 1 + 7 * sum(other < value for _, _, other in ROWS) // len(ROWS))
        for number, _, value in ROWS
    ]


def test_as_of_join_matches_latest_state_at_event_time(spark, rows):
    states = [(1, None, "first"), (1, 100, None), (1, 200, "last"), (2, 150, "only")]
    states += [
        (3, None, "first"),
        *((3, 20 + step * step // 9, str(step)) for step in range(5, 45)),
    ]
    result = joins.as_of_join(
        rows,
        create_df(spark, "key int, number int, state string", states),
        "key",
        "number",
        "state",
    )
    assert collect_rows(result, "number", "state") == [
        (
            number,
            [
                None,
                *(
                    state
                    for state_key, valid_from, state in states
                    if state_key == key and (valid_from or 0) <= number
                ),
            ][-1],
        )
        for number, key, _ in ROWS
    ]


def test_as_of_join_scans_and_shuffles_events_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    states_df = create_df(spark, "key long, id long, state string", [(1, 5, "only")])
    events_df = spark.range(9).selectExpr("id", "id % 2 AS key")
    plan_tree = get_physical_plan(
        joins.as_of_join(events_df, states_df, "key", "id", "state")
    ).split("\n\n")[0]
    assert (
        plan_tree.count("Range") == 1
        and plan_tree.partition("Range")[0].count("- Exchange") == 1
    )


def test_tiled_join_matches_inner_join(rows):
    left_df = rows.select("key", "number")
    right_df = rows.select("key", "value")
    assert collect_rows(
        joins.join_in_tiles(left_df, right_df, "key", rows_per_tile=60)
    ) == collect_rows(left_df.join(right_df, "key"))


def test_lookup_against_aggregate_uses_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    total_df = joins.lookup(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.sum("count"), F.max("payload")
    )
    assert total_df.collect()[0][0] == 30_000**2 + 60_000
    assert "skew=true" in get_physical_plan(total_df)
