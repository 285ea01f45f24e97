"""Suggest a product's category from its title and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    log1p,
    max_by,
    regexp_extract_all,
    size,
    struct,
    upper,
)

from tillhouse.functions.text import normalize_text, normalize_text_or_null
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.shop.records import current_products

HOLDOUT_MODULUS = 5

# Smoothing pseudocount per term, distributed across categories in proportion to their size.
PRIOR_PSEUDOCOUNT = 10.0

# Smoothing already favours large categories, so the log class prior gets only half weight.
CLASS_SIZE_WEIGHT = 0.5


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return the actual (``label``) and naive Bayes (``predicted``) category for each product with a title.

    Labelled products whose id is divisible by five are marked ``held_out`` and reserved for evaluation.
    """
    words = regexp_extract_all(upper("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    brand = concat_ws(" ", lit("brand:"), normalize_text("brand"))
    tokenized = materialize(
        current_products(products, "title", "brand", "category")
        .dropna(subset="title")
        .withColumn("label", normalize_text_or_null("category"))
        .select(
            "product_id",
            "label",
            (
                col("label").isNotNull() & (col("product_id") % HOLDOUT_MODULUS == 0)
            ).alias("held_out"),
            array_distinct(array_append(words, brand)).alias("terms"),
        )
    )
    train_df = tokenized.filter(col("label").isNotNull() & ~col("held_out"))
    return classify(tokenized, train_df, "product_id").select(
        "product_id", "label", "held_out", "predicted"
    )


def classify(df: DataFrame, train_df: DataFrame, key: str) -> DataFrame:
    """Add ``predicted``: the training ``label`` that best fits a row's ``terms``, or null without training data.

    The model is a sparse table with one weight per observed term-label pair, joined to each row's
    terms. Smoothing by class size gives all unseen pairs a weight of 0, so among the labels that
    share no term with a row, only the majority class can be predicted.
    """
    prior = (CLASS_SIZE_WEIGHT * log(count("*"))).alias("prior")
    label_stats = materialize(
        train_df.groupBy("label").agg(prior, F.sum(size("terms")).alias("size"))
    )
    total_terms, majority_class = label_stats.agg(
        F.sum("size"), F.max(struct("prior", "label"))
    ).first()
    if majority_class is None:
        return df.withColumn("predicted", lit(None).cast("string"))
    term = explode("terms").alias("term")
    term_counts = lookup(
        train_df.select("label", term).groupBy("term", "label").count(),
        label_stats,
        "label",
    )
    weights = term_counts.withColumn(
        "weight", log1p(col("count") / (PRIOR_PSEUDOCOUNT * col("size") / total_terms))
    )
    predictions = (
        lookup(df.select(key, term), weights, "term")
        .groupBy(key, "label")
        .agg(F.round(F.max("prior") + F.sum("weight"), 9).alias("score"))
        .filter(col("score") >= majority_class.prior)
        .groupBy(key)
        .agg(max_by("label", struct("score", "label")).alias("predicted"))
    )
    return df.join(predictions, key, "left").fillna(majority_class.label, "predicted")
