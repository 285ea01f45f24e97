"""Predict which buyers will make a repeat purchase."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
    unix_micros,
    when,
)

from tillhouse.functions.dates import MICROS_PER_DAY, utc_start_of_day, utc_date
from tillhouse.operators.calendar import get_date_span, get_trailing_date_span
from tillhouse.session import materialize
from tillhouse.shop.records import purchases


def predict_repeat_purchases(carts: DataFrame, days: int = 28) -> DataFrame:
    """Return each existing buyer's repeat purchase outcome and predicted probability for the last ``days`` days.

    A logistic regression is trained on a label window just before the holdout period, so no holdout
    data leaks into its features or labels. The label window covers at most half of the history.
    Predicted odds are scaled by the ratio of the holdout length to the label window length, which
    assumes that purchase rates are exponentially distributed across buyers.
    """
    visits = purchases(carts).groupBy(
        "user_id", utc_date("created_at").alias("sale_date")
    )
    visits = materialize(visits.agg(F.max("created_at").alias("last_at")))
    cutoff, _ = get_trailing_date_span(visits, "sale_date", days)
    history = visits.filter(col("sale_date") < cutoff)
    history_days = (cutoff - (get_date_span(history, "sale_date")[0] or cutoff)).days
    label_days = max(min(days, history_days // 2), 1)
    train_df = materialize(
        _build_user_features(
            history, cutoff - datetime.timedelta(days=label_days), label_days
        )
    )
    buyers = materialize(_build_user_features(visits, cutoff, label_days))

    bought_again = col("bought_again")
    if buyers.isEmpty():
        return buyers.select("user_id", bought_again, lit(0.0).alias("probability"))
    # Add one feature vector with both labels to keep the fit finite on small or degenerate training sets.
    pseudo_examples = (
        buyers.orderBy("user_id")
        .limit(1)
        .withColumn("bought_again", explode(lit([False, True])))
    )
    features = _clip_features(train_df)
    inputs = {
        "label": bought_again.cast("double"),
        "features": array_to_vector(array(*features)),
    }
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        train_df.union(pseudo_examples).withColumns(inputs)
    )
    offset = model.intercept + math.log(days / label_days)
    log_odds = offset + sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return buyers.select(
        "user_id", bought_again, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _clip_features(train_df: DataFrame) -> list[Column]:
    """Clip each element of ``features`` to its training range, since a longer history has out-of-range values."""
    bounds = (
        train_df.select(posexplode("features"))
        .groupBy("pos")
        .agg(F.min("col"), F.max("col"))
        .collect()
    )
    clipped = [
        least(greatest(col("features")[pos], lit(low)), lit(high))
        for pos, low, high in sorted(bounds)
    ]
    return clipped or [lit(0.0)]


def _build_user_features(
    visits: DataFrame, cutoff: datetime.date, days: int
) -> DataFrame:
    """For each user with visits before ``cutoff``, build ``features`` from them and label whether they bought again."""
    days_ago = (
        unix_micros(utc_start_of_day(cutoff)) - unix_micros("last_at")
    ) / MICROS_PER_DAY
    days_before_cutoff = when(days_ago > 0, days_ago)
    recency_days = F.min(days_before_cutoff)
    tenure_days = F.max(days_before_cutoff)
    visit_count = count(days_before_cutoff)
    # Add a week to the denominator so that a very recent first visit does not inflate the rate.
    visits_per_day = visit_count / (tenure_days - recency_days + 7)
    features = array(
        log1p(recency_days),
        recency_days / days,
        log1p(count_if(days_before_cutoff <= days)),
        log(visit_count / (tenure_days + 7)),
        log1p(recency_days * visits_per_day),
    )
    return (
        visits.groupBy("user_id")
        .agg(
            bool_or(days_ago <= 0).alias("bought_again"),
            recency_days.alias("idle_days"),
            features.alias("features"),
        )
        .dropna(subset="idle_days")
    )
