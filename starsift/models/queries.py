"""Entry points that train and apply the models on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.models import (
    categories,
    closure,
    forecast,
    ratings,
    recommendations,
    segments,
    sentiment,
    topics,
)
from starsift.sources.tables import read_table, read_tables


def bias_adjusted_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute business ratings adjusted for reviewer bias."""
    return ratings.compute_adjusted_ratings(read_table(spark, tables, "reviews"))


def predict_user_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Train on ratings before 2022, and predict later ratings for user-business pairs."""
    return ratings.predict_ratings(read_table(spark, tables, "reviews"))


def predict_stars_from_text(spark: SparkSession, tables: str) -> DataFrame:
    """Train on review texts before 2022, and predict star ratings for all other reviews."""
    return sentiment.predict_stars(read_table(spark, tables, "reviews"))


def recommend_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten unseen businesses to each user who wrote a review before 2022."""
    return recommendations.recommend(read_table(spark, tables, "reviews"))


def predict_business_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Score each business's closure probability, to validate open flags and repair invalid ones."""
    inputs = read_tables(spark, tables, "businesses", "checkins", "tips", "reviews")
    return closure.compute_closure_scores(*inputs)


def impute_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Predict a category from names and review texts, to impute instead of a placeholder."""
    return categories.impute_categories(
        *read_tables(spark, tables, "businesses", "reviews")
    )


def segment_users(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster users into six segments by their activity and the engagement they receive."""
    return segments.segment_users(read_table(spark, tables, "user_profiles"))


def forecast_weekly_checkins(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each state's check-ins for the twelve weeks from 2022-10-03."""
    return forecast.forecast_checkins(
        *read_tables(spark, tables, "checkins", "businesses")
    )


def review_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Extract topics from review and tip texts, and return each business's topic distribution."""
    return topics.compute_business_topics(
        *read_tables(spark, tables, "reviews", "tips")
    )
