"""Tests for basket analysis, graph algorithms and set similarity against brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from functools import partial

import pytest

from tests.support import (
    assert_frames_equal,
    create_df,
    collect_rows,
    shuffled_rows,
    run_reference_query,
    user,
)
from tillhouse import session
from tillhouse.affinity import jobs
from tillhouse.operators import graphs, similarity
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import join_in_tiles


def generate_random_sets(count, item_upper_bound, sizes):
    rng = random.Random(2)
    return [
        set(rng.sample(range(-2, item_upper_bound), rng.choice(sizes)))
        for _ in range(count)
    ]


ITEMSETS = generate_random_sets(60, 28, [1, 2, 2, 3, 3, 4, 9, 12])


@pytest.fixture(scope="module")
def baskets(spark):
    """Build baskets from two overlapping rows each. Baskets with nine or more items count as large."""
    rows = [
        (basket_id, chunk)
        for basket_id, items in enumerate(ITEMSETS)
        for chunk in (list(items)[:2], list(items)[1:])
    ]
    return Baskets.of(
        create_df(spark, "id int, items array<bigint>", [*rows, (99, [])]),
        "id",
        "items",
        small_basket=6,
    )


def count_subsets(sizes):
    return Counter(
        subset
        for items in ITEMSETS
        for size in sizes
        for subset in itertools.combinations(sorted(items), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_pair_counts_are_exact_for_small_and_large_baskets(baskets, min_baskets):
    expected = sorted(
        (*pair, count)
        for pair, count in count_subsets([2]).items()
        if count >= min_baskets
    )
    assert (
        collect_rows(baskets.frequent_pairs(min_baskets), "item_a", "item_b", "baskets")
        == expected
    )


def test_finds_frequent_itemsets_of_all_sizes(baskets):
    expected = {
        subset: count
        for subset, count in count_subsets(range(2, 13)).items()
        if count >= 3
    }
    assert max(map(len, expected)) > 3 and baskets.count() == len(ITEMSETS)
    assert {
        tuple(items): count for items, count in collect_rows(baskets.frequent_sets(3))
    } == expected


def test_very_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "0 AS basket", "array(id) AS items"
    )
    baskets_df = large_basket_df.union(
        create_df(spark, "basket int, items array<bigint>", [(1, [5, 7]), (2, [5, -1])])
    )
    assert collect_rows(
        Baskets.of(baskets_df, "basket", "items").frequent_pairs(2)
    ) == [(5, 7, 2)]


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    star = [(2**62, leaf) for leaf in range(500, 600)]
    edges = [*itertools.pairwise(chain), *star, (900, 900), (700, 701), (701, 700)]
    expected = {
        **dict.fromkeys(range(-99, 100), -100),
        **dict.fromkeys([*range(501, 600), 2**62], 500),
        701: 700,
    }
    assert collect_rows(
        graphs.connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == sorted(expected.items())


def test_households_match_on_historical_addresses_and_ignore_blanks(spark, landed):
    addresses = {
        1: "Öre 1",
        2: " öRE 1 ",
        3: "Vero 2",
        4: " ",
        5: " ",
        6: "Vero 2\t",
        None: "Vero 2",
    }
    landed.add(
        "users",
        [
            *(user(user_id, line=line) for user_id, line in addresses.items()),
            user(7, address=None),
        ],
    )
    landed.add(
        "user_changes",
        [user(2, line="Vero 2", deleted=True), user(8, line="Vero 2", code="9")],
    )
    singletons = [(user_id, user_id, 1) for user_id in range(4, 9)]
    assert collect_rows(jobs.household_groups(spark, landed.folder)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *singletons,
    ]


def test_cliques_sharing_a_hub_remain_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (10, 20, 30, 40)]
    edges = [
        (a, b, 5) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(0, node, 4) for clique in cliques for node in clique]
    community_by_node = dict(
        collect_rows(
            graphs.communities(
                create_df(spark, "a int, b int, weight int", [*edges, (90, 91, 1)])
            )
        )
    )
    labels = [
        {community_by_node[node] for node in group} for group in [*cliques, (90, 91)]
    ]
    assert [len(group) for group in labels] == [1] * 5 and len(set.union(*labels)) == 5


def test_ring_communities_reach_near_optimal_modularity(spark):
    ring_df = create_df(
        spark,
        "a int, b int, weight int",
        [(node, (node + 1) % 900, 1) for node in range(900)],
    )
    community_by_node = dict(collect_rows(graphs.communities(ring_df)))
    cut_size = sum(
        community_by_node[node] != community_by_node[(node + 1) % 900]
        for node in community_by_node
    )
    # The optimal partition has 30 segments of 30 nodes each and a modularity of 0.933.
    assert (
        1
        - cut_size / 900
        - sum(
            (size / 900) ** 2 for size in Counter(community_by_node.values()).values()
        )
        > 0.925
    )


def test_label_update_iterations_do_not_reshuffle_edges(
    spark, monkeypatch, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graphs, "ARCS_PER_PART", 100)
    clique = [(a, b, 1) for a, b in itertools.combinations(range(200), 2)]

    def count_shuffled_rows(patience):
        monkeypatch.setattr(graphs, "PATIENCE", patience)
        with shuffled_rows(spark, tmp_path) as records_per_task:
            community_by_node = dict(
                collect_rows(
                    graphs.communities(
                        create_df(spark, "a int, b int, weight int", clique)
                    )
                )
            )
        assert community_by_node == dict.fromkeys(range(200), 199)
        return sum(records_per_task)

    assert (
        0
        < count_shuffled_rows(patience=3) - count_shuffled_rows(patience=1)
        < len(clique)
    )


def test_communities_are_unchanged_when_hubs_are_split_across_partitions(
    spark, monkeypatch, settings
):
    edges_df = create_df(
        spark,
        "a int, b int, weight int",
        [(*pair, count) for pair, count in count_subsets([2]).items()],
    )
    baseline = collect_rows(graphs.communities(edges_df))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graphs, "ARCS_PER_PART", 24)
    monkeypatch.setattr(session, "MAX_TASK_ROWS", 200)
    assert (
        len({community for _, community in baseline}) > 1
        and collect_rows(graphs.communities(edges_df)) == baseline
    )


def test_page_rank_on_weighted_path(spark):
    scores = graphs.page_rank(
        create_df(spark, "a int, b int, weight int", [(1, 2, 3), (2, 3, 1)]),
        steps=2,
        damping=0.5,
    )
    # Ranks start at 1/3 each; the first iteration gives 7/24, 1/2 and 5/24.
    assert collect_rows(scores) == [
        pytest.approx(row)
        for row in [(1, 1, 17 / 48), (2, 2, 20 / 48), (3, 1, 11 / 48)]
    ]


def test_sample_communities_have_higher_modularity_than_categories(spark, sample_dir):
    products = (
        jobs.product_communities(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("product_id")
    )
    edges = (
        run_reference_query(sample_dir, "product_pairs")
        .to_pandas()
        .query("baskets >= 2")
    )

    def compute_modularity(labels):
        source, target = (
            edges[column].map(labels) for column in ("product_a", "product_b")
        )
        weights = edges.baskets / edges.baskets.sum()
        return (
            weights[source == target].sum() - (weights.groupby(source).sum() ** 2).sum()
        )

    assert sorted(products.index) == sorted(set(edges.product_a))
    assert (
        compute_modularity(products.community_id)
        > compute_modularity(products.category)
        > 0.2
    )
    for community_id, members in products.groupby("community_id"):
        assert (community_id, {len(members)}) == (
            members.index.min(),
            set(members.community_size),
        )
        if members.category.notna().any():
            assert set(members.leading_category) == {members.category.mode()[0]}


@pytest.mark.parametrize("rows_per_tile", [1_000, 4])
def test_finds_similar_sets_with_duplicates_and_skewed_keys(
    spark, monkeypatch, rows_per_tile
):
    monkeypatch.setattr(
        similarity, "join_in_tiles", partial(join_in_tiles, rows_per_tile=rows_per_tile)
    )
    sets = generate_random_sets(90, 12, [2, 3, 4, 5, 8, 10])
    sets += [{1, 2, 3, 4, 5}] * 3 + [{1, 2, 3}, set(range(300)), set(range(75, 375))]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 3 and 5 * len(x & y) >= 3 * len(x | y)
    ]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members_df = create_df(
        spark, "owner int, item int", [*rows, *rows, (0, None), (None, 1)]
    )
    assert (
        collect_rows(similarity.find_similar_sets(members_df, 0.6, min_size=3))
        == expected
    )


def test_approx_similar_shoppers_matches_reference_query(spark, sample_dir):
    assert_frames_equal(
        jobs.approx_similar_shoppers(spark, sample_dir),
        run_reference_query(sample_dir, "all_similar_shoppers"),
    )
