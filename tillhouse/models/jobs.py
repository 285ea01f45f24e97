"""Jobs that fit a model and return its predictions alongside the actual values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.sales import aggregate_daily_category_sales
from tillhouse.models import categories, forecast, loyalty, recommendations, spending
from tillhouse.sources.landing import Landing


def spend_by_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit buyer spending as a function of age for each category."""
    return spending.fit_age_trends(
        *Landing(spark, data_dir).tables("users", "products", "carts")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by age, spending and items bought."""
    return spending.segment_buyers(*Landing(spark, data_dir).tables("users", "carts"))


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 28
) -> DataFrame:
    """Recommend ten unpurchased products to each buyer, holding out the last ``held_out_days`` for evaluation."""
    carts = Landing(spark, data_dir).table("carts")
    return recommendations.recommend(
        recommendations.get_training_purchases(carts, held_out_days)
    )


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on titles and brands to suggest categories for uncategorized products."""
    return categories.suggest_categories(Landing(spark, data_dir).table("products"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which buyers make a repeat purchase in the last four weeks, using earlier history."""
    return loyalty.predict_repeat_purchases(Landing(spark, data_dir).table("carts"))


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily items sold per category for the last two weeks, using earlier history."""
    return forecast.forecast_items(
        aggregate_daily_category_sales(
            *Landing(spark, data_dir).tables("carts", "products")
        )
    )
