"""Reconcile stated aggregates with source records, and source tips with the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nanvl,
    try_divide,
    when,
    year,
    zeroifnull,
)

from starsift.functions.dates import day_of
from starsift.functions.ratings import mean_rating, rating_totals
from starsift.operators.reshape import prepend_literal_columns, union_all
from starsift.operators.skew import lookup_join
from starsift.plans.activity import dated_posts, filter_and_normalize_ids, review_totals
from starsift.plans.prepared import prepare_checkins, prepare_posts
from starsift.plans.recipes import tidy_ids_and_texts
from starsift.plans.reports import BUSINESS_DAY_KEYS, WEIGHT, collapse_to_weights
from starsift.schemas import SIGNUP_COLUMN

STAR_TOLERANCE = 0.5


def compare_business_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each business's stated stars and review count with those computed from its reviews."""
    stated_df = filter_and_normalize_ids(businesses, "business_id").select(
        "business_id",
        col("stars").alias("stated_stars"),
        col("review_count").alias("stated_reviews"),
    )
    rating_diff = nanvl(F.abs(col("stated_stars") - mean_rating()), lit(None))
    return lookup_join(
        stated_df.distinct(), review_totals(reviews), "business_id", "left"
    ).select(
        *stated_df.columns,
        zeroifnull("reviews").alias("found_reviews"),
        mean_rating().alias("found_stars"),
        (rating_diff > STAR_TOLERANCE).alias("stars_disagree"),
    )


def compare_user_ratings(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each user's stated rating, review count and sign-up date with their reviews.

    Sign-ups and reviews are aggregated into one timeline with a row per user and day, so the window
    that counts earlier reviews is bounded by the number of days, however many reviews a user has.
    """
    stated_df = filter_and_normalize_ids(users, "user_id").select(
        "user_id",
        col("average_stars").alias("stated_stars"),
        col("review_count").alias("stated_reviews"),
        day_of(SIGNUP_COLUMN).alias("signup_day"),
    )
    signups = prepend_literal_columns(
        stated_df.select("user_id", col("signup_day").alias("day")), signup=True
    )
    timeline = (
        union_all([dated_posts(reviews, "user_id", "stars"), signups])
        .groupBy(col("user_id").alias("author"), "day")
        .agg(
            F.max("signup").alias("signup"),
            count_if(isnull("signup")).alias("reviews"),
            *rating_totals(),
        )
    )
    user_window = Window.partitionBy("author")
    preceding_window = user_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    dated_review_count = when(isnotnull("day"), col("reviews"))
    metrics = {
        "found_reviews": F.sum("reviews").over(user_window),
        "found_stars": try_divide(
            F.sum("star_sum").over(user_window), F.sum("ratings").over(user_window)
        ),
        "reviews_before_signup": coalesce(
            F.sum(dated_review_count).over(preceding_window), lit(0)
        ),
    }
    actual_df = timeline.withColumns(metrics).filter("signup")
    join_condition = (col("user_id") == col("author")) & col("signup_day").eqNullSafe(
        col("day")
    )
    return lookup_join(stated_df.distinct(), actual_df, join_condition).select(
        *stated_df.columns, *metrics
    )


def count_excluded_tips(
    tips: DataFrame, checkins: DataFrame, businesses: DataFrame, users: DataFrame
) -> DataFrame:
    """Count distinct tips by year and first reason for exclusion from the tip reports, if any."""
    lookups_by_reason = {
        "unknown_business": businesses.select("business_id"),
        "no_checkin": prepare_checkins(checkins),
        "unknown_user": tidy_ids_and_texts(users.select("user_id")),
    }
    weighted_tips = collapse_to_weights(
        prepare_posts(tips, [*BUSINESS_DAY_KEYS, "user_id"])
    )
    outcome = when(isnull("date"), "no_day")
    for reason, lookup_df in lookups_by_reason.items():
        key_counts = collapse_to_weights(lookup_df).withColumnRenamed(WEIGHT, reason)
        weighted_tips = lookup_join(
            weighted_tips, key_counts, lookup_df.columns, "left"
        )
        outcome = outcome.when(isnull(reason), reason)
    return weighted_tips.groupBy(
        year("date").alias("year"), outcome.otherwise("reported").alias("outcome")
    ).agg(F.sum(WEIGHT).alias("tip_count"))
