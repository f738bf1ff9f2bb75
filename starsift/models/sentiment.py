"""Predict star ratings from review text using ridge regression on unigrams and bigrams."""

from datetime import date

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from starsift.functions.dates import day_of
from starsift.functions.ratings import NEUTRAL_STARS, clip_to_scale, is_valid_rating
from starsift.functions.text import words
from starsift.models.holdout import CUTOFF, UNBOUNDED_MAX_ITER
from starsift.plans.activity import dated_posts, deduplicate_posts
from starsift.sources.workspace import materialize

# Feature hashing needs no vocabulary and keeps the model size fixed regardless of data volume.
NUM_FEATURES = 2**16
RIDGE_PENALTY = 0.1


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    tokenized = df.withColumn("words", words(coalesce("text", lit(""))))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    hashed = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="counts"
    ).transform(terms)
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed)


def predict_stars(
    reviews: DataFrame,
    cutoff: date = CUTOFF,
    num_features: int = NUM_FEATURES,
    tolerance: float = 1e-2,
) -> DataFrame:
    """Train on rated reviews before ``cutoff``, and predict star ratings for all other reviews.

    Terms are hashed into ``num_features`` buckets. Training runs to convergence within ``tolerance``.
    """
    is_training = coalesce(is_valid_rating() & (day_of("date") < cutoff), lit(False))
    train_df = _with_features(
        deduplicate_posts(reviews.filter(is_training), "stars", "text"), num_features
    )
    train_df = materialize(train_df.select("features", "stars"), "examples")
    test_df = dated_posts(reviews.filter(~is_training), "review_id", "stars", "text")
    if train_count := train_df.count():
        regression = LinearRegression(
            labelCol="stars",
            regParam=RIDGE_PENALTY / train_count,
            standardization=False,
            maxIter=UNBOUNDED_MAX_ITER,
            tol=tolerance,
        )
        scored = regression.fit(train_df).transform(
            _with_features(test_df, num_features)
        )
    else:
        scored = test_df.withColumn("prediction", lit(NEUTRAL_STARS))
    predicted = clip_to_scale(col("prediction")).alias("predicted_stars")
    return scored.select("review_id", "day", "stars", predicted)
