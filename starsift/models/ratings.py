"""Model ratings as the global mean plus a business bias and a user bias.

The two bias terms are fitted alternately, and shrunk towards zero when based on few ratings
(Koren, "Factor in the Neighbors", 2010).
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from starsift.functions.dates import day_of
from starsift.functions.ratings import (
    NEUTRAL_STARS,
    clip_to_scale,
    is_valid_rating,
    mean_rating,
    rating_totals,
)
from starsift.models.holdout import CUTOFF
from starsift.operators.iteration import repeated_join
from starsift.operators.skew import lookup_join
from starsift.plans.activity import deduplicate_posts
from starsift.sources.workspace import materialize

# Regularization pseudo-count: the number of extra zero-bias ratings assumed per business and user.
DAMPING = 5


def _user_business_totals(reviews: DataFrame) -> DataFrame:
    ratings = deduplicate_posts(
        reviews.filter(is_valid_rating()), "user_id", "business_id", "stars"
    ).dropna()
    return ratings.groupBy("user_id", "business_id").agg(*rating_totals())


class BiasModel(NamedTuple):
    """The global ``mean`` and a bias (``offset``) for each ID in ``businesses`` and ``users``."""

    mean: float
    businesses: DataFrame
    users: DataFrame


def fit_bias_model(reviews: DataFrame, iterations: int) -> BiasModel:
    """Alternately fit business and user biases from zero. ``iterations`` must be at least 1."""
    pairs = materialize(_user_business_totals(reviews), "ratings")
    mean_stars = mean_rating(F.sum("star_sum"), F.sum("ratings"))
    (global_mean,) = pairs.agg(coalesce(mean_stars, lit(NEUTRAL_STARS))).first()
    residual = col("star_sum") - col("ratings") * (global_mean + col("offset"))
    bias_aggs = [
        (F.sum(residual) / (F.sum("ratings") + DAMPING)).alias("offset"),
        F.sum("ratings").alias("rating_count"),
        mean_stars.alias("mean_stars"),
    ]
    with_user_bias = pairs.withColumn("offset", lit(0.0))
    with (
        repeated_join(pairs, "business_id") as join_businesses,
        repeated_join(pairs, "user_id") as join_users,
    ):
        for _ in range(iterations):
            businesses = materialize(
                with_user_bias.groupBy("business_id").agg(*bias_aggs), "offsets"
            )
            users = join_businesses(businesses).groupBy("user_id").agg(*bias_aggs)
            with_user_bias = join_users(users)
    return BiasModel(global_mean, businesses, users)


def compute_adjusted_ratings(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each rated business's raw mean rating and its rating adjusted for user bias."""
    model = fit_bias_model(reviews, iterations)
    adjusted = (model.mean + col("offset")).alias("adjusted_stars")
    return model.businesses.select(
        "business_id", "rating_count", "mean_stars", adjusted
    )


def predict_ratings(
    reviews: DataFrame, cutoff: date = CUTOFF, iterations: int = 3
) -> DataFrame:
    """Return actual and predicted stars for user-business pairs rated on or after ``cutoff``."""
    model = fit_bias_model(reviews.filter(day_of("date") < cutoff), iterations)
    test_df = _user_business_totals(reviews.filter(day_of("date") >= cutoff))
    prediction = lit(model.mean)
    for key, biases in {
        "business_id": model.businesses,
        "user_id": model.users,
    }.items():
        offsets = biases.select(key, col("offset").alias(f"of_{key}"))
        test_df = lookup_join(test_df, offsets, key, "left")
        prediction += zeroifnull(f"of_{key}")
    return test_df.select(
        "user_id",
        "business_id",
        mean_rating().alias("actual_stars"),
        clip_to_scale(prediction).alias("predicted_stars"),
    )
