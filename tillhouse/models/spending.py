"""Models of buyer spending: age regression and k-means segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_pop,
    struct,
)

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.shop.records import (
    current_products,
    current_users,
    sold_lines,
    spending_per_user,
)

# K-means converges once no centroid moves by more than this many standard deviations.
CENTROID_TOLERANCE = 0.02


def fit_age_trends(
    users: DataFrame, products: DataFrame, carts: DataFrame, min_buyers: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log spending on buyer age for each category."""
    product_categories = current_products(products, "category").dropna()
    spending = (
        lookup(sold_lines(carts), product_categories, "product_id")
        .groupBy("category", "user_id")
        .agg(log(F.sum("amount")).alias("log_amount"))
    )
    x, y = col("age"), col("log_amount")
    sum_squared_errors = greatest(
        regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), lit(0.0)
    )
    return (
        lookup(spending, current_users(users, "age").filter(x > 0), "user_id")
        .groupBy("category")
        .agg(
            count("*").alias("buyers"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            sqrt(sum_squared_errors / count("*")).alias("rmse"),
            (F.min(x) < F.max(x)).alias("ages_differ"),
        )
        .filter((col("buyers") >= min_buyers) & col("ages_differ"))
        .drop("ages_differ")
    )


def segment_buyers(
    users: DataFrame, carts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers with k-means on standardized age, log spending and log item count.

    Segments are numbered from 0 in ascending order of spending, so labels are comparable between runs.
    """
    user_ages = current_users(users, "age").filter(col("age") > 0)
    buyers = user_ages.join(spending_per_user(carts), "user_id").select(
        "user_id", "age", "total_amount", "total_items"
    )
    buyers = materialize(buyers)
    features = [log("total_amount"), log("total_items"), col("age").cast("double")]
    feature_stats = buyers.agg(
        *[struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in features]
    ).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return buyers.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=CENTROID_TOLERANCE).fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_spending = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = array_position(lit(clusters_by_spending), col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
