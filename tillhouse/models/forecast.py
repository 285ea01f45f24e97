"""Forecast daily items sold per category."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    try_divide,
    weekday,
    when,
)

from tillhouse.operators.calendar import (
    get_date_span,
    fill_dates,
    get_trailing_date_span,
)

# Half-life of the weights used for a category's level: in days, or as a fraction of a short history.
HALF_LIFE_DAYS = 14
HALF_LIFE_SHARE = 0.2

# Items sold per weekday at which a category's own seasonality and the shop-wide prior have equal weight.
SEASONALITY_PRIOR_ITEMS = 3_000


def forecast_items(daily_sales: DataFrame, days: int = 14) -> DataFrame:
    """Return actual and forecast items per category for the last ``days`` days, trained on earlier dates.

    The forecast is a level times a weekday factor (weekday mean divided by overall mean). The level is
    a deseasonalized, exponentially weighted mean. Each window partition holds one row per date.
    """
    date = col("sale_date")
    items = col("items_sold")
    cutoff, end_date = get_trailing_date_span(daily_sales, date, days)
    history = daily_sales.filter(date < cutoff)
    start_date = get_date_span(history, date)[0] or cutoff
    series = fill_dates(
        daily_sales,
        history.select("category").distinct(),
        "sale_date",
        (start_date, end_date),
        ["items_sold"],
    )

    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", weekday(date))
    train_items = when(date < cutoff, items)
    prior_items = (
        lit(_weekday_factors(history, start_date, cutoff))[weekday(date)]
        * SEASONALITY_PRIOR_ITEMS
    )
    baseline_items = count(train_items).over(weekday_window) * avg(train_items).over(
        category_window
    )
    factor = (
        coalesce(F.sum(train_items).over(weekday_window), lit(0)) + prior_items
    ) / (baseline_items + SEASONALITY_PRIOR_ITEMS)
    half_life = min(HALF_LIFE_DAYS, 1 + HALF_LIFE_SHARE * (cutoff - start_date).days)
    weight = when(date < cutoff, F.pow(0.5, datediff(lit(cutoff), date) / half_life))
    level = try_divide(
        F.sum(weight * items).over(category_window),
        F.sum(weight * col("factor")).over(category_window),
    )
    return (
        series.withColumn("factor", factor)
        .select(
            "category",
            date,
            items,
            coalesce(level * col("factor"), lit(0.0)).alias("forecast"),
        )
        .filter(date >= cutoff)
    )


def _weekday_factors(
    history: DataFrame, start_date: datetime.date, cutoff: datetime.date
) -> list[float]:
    """Return the shop-wide seasonal factor for each weekday, Monday first. Unobserved weekdays default to 1."""
    day_counts = Counter(
        (start_date.weekday() + day) % 7 for day in range((cutoff - start_date).days)
    )
    totals = Counter(
        dict(history.groupBy(weekday("sale_date")).sum("items_sold").collect())
    )
    return [
        (
            totals[day] / day_counts[day] * day_counts.total() / totals.total()
            if day_counts[day]
            else 1.0
        )
        for day in range(7)
    ]
