"""Each model must beat a simple baseline on held-out data and handle insufficient training data."""

from __future__ import annotations

import datetime
import itertools
import os

import numpy as np
import pytest

from tests.support import (
    make_timestamp,
    make_cart,
    product,
    collect_rows,
    run_reference_query,
    user,
)
from tillhouse.analytics.sales import aggregate_daily_category_sales
from tillhouse.models import forecast, jobs, loyalty, recommendations
from tillhouse.shop.records import purchases
from tillhouse.sources.landing import Landing


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def lines(sample_dir):
    return (
        run_reference_query(sample_dir, "sold_lines")
        .to_pandas()
        .dropna(subset="sale_date")
    )


def split(lines, holdout_days):
    is_held_out = lines.sale_date > lines.sale_date.max() - datetime.timedelta(
        days=holdout_days
    )
    return lines[~is_held_out], lines[is_held_out]


def load_first_days(spark, days):
    """Return the carts from the first `days` days of the large sample, along with all its products."""
    carts_df, products_df = Landing(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).tables("carts", "products")
    return carts_df.where(carts_df.created_at < make_timestamp(days=days)), products_df


def compute_forecast_and_baseline_errors(rows, items_sold):
    cutoff = min(date for _, date, _, _ in rows)
    error = naive_error = 0
    for category, date, actual, predicted in rows:
        assert actual == items_sold.get((category, date), 0) and predicted >= 0
        baseline_date = cutoff + datetime.timedelta(days=(date - cutoff).days % 7 - 7)
        error += abs(predicted - actual)
        naive_error += abs(items_sold.get((category, baseline_date), 0) - actual)
    return error, naive_error


def test_recommendations_beat_popularity_baseline(spark, sample_dir, lines):
    train, holdout = split(lines, 28)
    purchased = train.groupby("user_id").product_id.agg(set)
    holdout_pairs = set(zip(holdout.user_id, holdout.product_id))
    ranked_products = (
        train.groupby("product_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (u, p)
        for u, seen in purchased.items()
        for p in itertools.islice((p for p in ranked_products if p not in seen), 10)
    }

    recs = to_pandas(jobs.product_recommendations(spark, sample_dir)).sort_values(
        ["user_id", "pick_no"]
    )
    assert set(recs.user_id) == set(purchased.index) and set(recs.product_id) <= set(
        ranked_products
    )
    for user_id, user_recs in recs.groupby("user_id"):
        assert (
            list(user_recs.pick_no) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.product_id) - purchased[user_id]) == 10
    assert len(set(zip(recs.user_id, recs.product_id)) & holdout_pairs) > 1.25 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_fall_back_to_popular_unpurchased_products_without_rules(
    landed,
):
    purchased = {1: range(1, 13), 2: [*range(1, 7), 8, 9], 3: range(1, 12), 4: [1]}
    carts = [
        make_cart(100 * buyer + item, buyer, item)
        for buyer, items in purchased.items()
        for item in items
    ]
    recs_df = recommendations.recommend(purchases(landed.add("carts", carts)), count=2)
    assert collect_rows(recs_df.drop("score")) == [
        (2, 1, 7),
        (2, 2, 10),
        (3, 1, 12),
        (4, 1, 2),
        (4, 2, 3),
    ]


def test_segments_converge_with_lower_inertia_than_spending_quintiles(
    spark, sample_dir
):
    buyers = to_pandas(jobs.user_segments(spark, sample_dir)).sort_values(
        ["total_amount", "user_id"]
    )
    features = np.column_stack(
        [
            np.log(buyers.total_amount.astype(float)),
            np.log(buyers.total_items),
            buyers.age,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    quintile_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(features, 5)
    )
    assert (nearest_segment == buyers.segment).mean() >= 0.95
    assert ((features - centroids[buyers.segment]) ** 2).sum() < quintile_inertia
    assert centroids[0, 0] < centroids[2, 0] < centroids[4, 0]


def test_regression_recovers_slope_when_spending_doubles_every_ten_years(spark, landed):
    # At each age, buyers are split evenly between spending 0.5x and 2x of 2 ** (age / 10), each across two carts.
    buyers = list(enumerate(itertools.product([20, 30, 40], [0.5, 2], range(5))))
    landed.add("products", [product(1), product(2, category="too few buyers")])
    landed.add("users", [user(user_id, age) for user_id, (age, _, _) in buyers])
    carts = [
        make_cart(1, user_id, (1, 1, factor * 2 ** (age // 10) / 2))
        for user_id, (age, factor, _) in buyers
    ]
    landed.add("carts", [*carts, *carts, make_cart(2, 0, 2)])
    [(category, count, *fit)] = collect_rows(
        jobs.spend_by_age_model(spark, landed.folder)
    )
    assert (category, count) == ("tea", 30) and fit == pytest.approx(
        [np.log(2) / 10, 0, np.log(2)], abs=1e-9
    )


def test_two_distinct_buyer_profiles_produce_two_segments(spark, landed):
    landed.add("users", [user(1), user(2), user(3), user(4, age=0), user(5)])
    landed.add(
        "carts",
        [
            make_cart(1, 1, 1),
            make_cart(2, 2, 1),
            make_cart(3, 3, (1, 1, 900)),
            make_cart(4, 4, 1),
        ],
    )
    assert collect_rows(
        jobs.user_segments(spark, landed.folder), "user_id", "segment"
    ) == [(1, 0), (2, 0), (3, 1)]


def test_classifier_halves_errors_of_majority_class_baseline(spark, sample_dir):
    products = to_pandas(jobs.category_from_title(spark, sample_dir))
    train_labels = products[~products.held_out].label.dropna()
    holdout = products[products.held_out]
    assert set(products.predicted) <= set(train_labels)
    assert (holdout.predicted != holdout.label).sum() <= (
        holdout.label != train_labels.mode()[0]
    ).sum() / 2


def test_classifier_excludes_holdout_from_training_and_ignores_case(spark, landed):
    titles = {
        1: ("Großes Zelt", " Camp"),
        2: ("Pot", "tea"),
        3: ("GROSSES", ""),
        4: (None, "tea"),
        -5: ("pot", "new"),
    }
    landed.add(
        "products",
        [
            product(n, category=category, title=title, brand=None)
            for n, (title, category) in titles.items()
        ],
    )
    assert collect_rows(jobs.category_from_title(spark, landed.folder)) == [
        (-5, "new", True, "tea"),
        (1, "camp", False, "camp"),
        (2, "tea", False, "tea"),
        (3, None, False, "camp"),
    ]


def test_classifier_uses_all_terms_with_large_vocabulary_and_many_labels(spark, landed):
    train_products = [
        product(5 * n + 1, category=f"kind {n}", title=f"word{n}", brand=f"make{n}")
        for n in range(12_000)
    ]
    landed.add(
        "products",
        [
            *train_products,
            *(
                product(5 * n + 2, category=None, title=f"WORD{n}")
                for n in range(12_000)
            ),
        ],
    )
    unlabeled_df = jobs.category_from_title(spark, landed.folder).where("label IS NULL")
    assert collect_rows(unlabeled_df, "product_id", "predicted") == [
        (5 * n + 2, f"kind {n}") for n in range(12_000)
    ]


def test_single_known_category_is_predicted_for_all_products(spark, landed):
    landed.add("products", [product(1, title=""), product(2, category=None)])
    assert collect_rows(
        jobs.category_from_title(spark, landed.folder), "predicted"
    ) == [("tea",), ("tea",)]


def test_repeat_purchase_model_beats_recency_baseline_and_is_calibrated(
    spark, sample_dir, lines
):
    train, holdout = split(lines, 28)
    buyers = (
        to_pandas(jobs.repeat_purchase_model(spark, sample_dir))
        .set_index("user_id")
        .sort_index()
    )
    last_purchase_at = train.groupby("user_id").created_at.max()
    assert list(buyers.index) == list(last_purchase_at.index)
    assert list(buyers.bought_again) == list(buyers.index.isin(holdout.user_id))
    assert (
        buyers.probability.rank()[buyers.bought_again].mean()
        > last_purchase_at.rank()[buyers.bought_again].mean()
    )
    assert abs(buyers.probability.mean() - buyers.bought_again.mean()) < 0.05


@pytest.mark.parametrize("days", [38, 42, 56, 63])
def test_repeat_purchase_model_beats_baseline_on_short_history(spark, days):
    carts_df, _ = load_first_days(spark, days)
    buyers = (
        to_pandas(loyalty.predict_repeat_purchases(carts_df))
        .set_index("user_id")
        .sort_index()
    )
    train = to_pandas(
        purchases(load_first_days(spark, days - 28)[0]).select("user_id", "created_at")
    )
    last_purchase_at = train.groupby("user_id").created_at.max()
    assert (
        buyers.probability.rank()[buyers.bought_again].mean()
        > last_purchase_at.rank()[buyers.bought_again].mean()
    )
    assert abs(buyers.probability.mean() - buyers.bought_again.mean()) < 0.1


def test_repeat_purchase_model_returns_probabilities_with_few_visits(spark, landed):
    visits = [(1, 0), (2, 9), (2, 37), (3, 10)]
    landed.add(
        "carts",
        [
            make_cart(1, buyer, 1, created_at=make_timestamp(days=day))
            for buyer, day in visits
        ],
    )
    rows = collect_rows(jobs.repeat_purchase_model(spark, landed.folder))
    assert [row[:2] for row in rows] == [(1, False), (2, True)] and all(
        0 < row[2] < 1 for row in rows
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, lines):
    categories = (
        run_reference_query(sample_dir, "current_products")
        .to_pandas()[["product_id", "category"]]
        .dropna()
    )
    items_sold = (
        lines.merge(categories)
        .groupby(["category", "sale_date"])
        .quantity.sum()
        .to_dict()
    )
    rows = collect_rows(jobs.category_sales_forecast(spark, sample_dir))
    error, naive_error = compute_forecast_and_baseline_errors(rows, items_sold)
    assert error < 0.9 * naive_error


@pytest.mark.parametrize("days", [24, 31, 45])
def test_forecast_beats_baseline_on_short_history(spark, days):
    daily_sales_df = aggregate_daily_category_sales(*load_first_days(spark, days))
    items_sold = {
        row[:2]: row[2]
        for row in collect_rows(daily_sales_df, "category", "sale_date", "items_sold")
    }
    error, naive_error = compute_forecast_and_baseline_errors(
        collect_rows(forecast.forecast_items(daily_sales_df)), items_sold
    )
    assert error < 0.9 * naive_error


@pytest.mark.parametrize("known_days", [10, 21, 26])
def test_forecast_captures_weekly_seasonality_without_data_leakage(
    spark, landed, known_days
):
    pattern = [1, 1, 2, 2, 3, 9, 5] * 6
    quantities = pattern[:known_days] + [500] * 14
    landed.add("products", [product(1)])
    landed.add(
        "carts",
        [
            make_cart(1, 1, (1, quantity, 60), created_at=make_timestamp(days=day))
            for day, quantity in enumerate(quantities)
        ],
    )
    forecasts = [
        row[-1]
        for row in collect_rows(jobs.category_sales_forecast(spark, landed.folder))
    ]
    assert forecasts == pytest.approx(pattern[known_days : known_days + 14])
