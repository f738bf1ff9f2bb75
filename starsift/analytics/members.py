"""User activity by sign-up cohort and elite status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode_outer,
    isnotnull,
    isnull,
    length,
    try_divide,
    when,
    year,
)

from starsift.functions.dates import day_of
from starsift.functions.ratings import mean_rating, rating_totals
from starsift.functions.text import split_list_items
from starsift.operators.reshape import union_all
from starsift.plans.activity import dated_posts, filter_and_normalize_ids
from starsift.schemas import SIGNUP_COLUMN


def compute_cohort_activity(
    users: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Count the users who wrote a review or tip, per sign-up cohort and calendar year."""
    cohorts = (
        filter_and_normalize_ids(users, "user_id")
        .groupBy("user_id")
        .agg(year(F.min(day_of(SIGNUP_COLUMN))).alias("cohort_year"))
    )
    posts = union_all(df.select("user_id", "date") for df in (reviews, tips))
    active_user_years = (
        filter_and_normalize_ids(posts, "user_id")
        .select("user_id", year(day_of("date")).alias("activity_year"))
        .dropna()
        .distinct()
    )
    return (
        active_user_years.join(cohorts, "user_id")
        .groupBy("cohort_year", "activity_year")
        .agg(count("*").alias("active_users"))
        .join(
            cohorts.groupBy("cohort_year").agg(count("*").alias("cohort_users")),
            "cohort_year",
        )
        .withColumn("active_share", col("active_users") / col("cohort_users"))
    )


def compare_elite_reviews(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Compute yearly review count, mean rating and length for elite, regular and unknown authors.

    Reviews are pre-aggregated per author and year to avoid hot keys in the join.
    """
    item = col("item")
    authors = (
        filter_and_normalize_ids(users, "user_id")
        .select("user_id", explode_outer(split_list_items("elite")).alias("item"))
        .groupBy("user_id")
        .agg(
            collect_set(when(item.rlike(r"^\d{4}\z"), item.cast("int"))).alias(
                "elite_years"
            )
        )
    )
    yearly_totals = (
        dated_posts(
            reviews.withColumn("length", length("text")), "user_id", "stars", "length"
        )
        .filter(isnotnull("day"))
        .groupBy("user_id", year("day").alias("year"))
        .agg(
            count("*").alias("reviews"),
            *rating_totals(),
            count("length").alias("texts"),
            F.sum("length").alias("length"),
        )
    )
    status = (
        when(isnull("elite_years"), "unknown")
        .when(array_contains("elite_years", col("year")), "elite")
        .otherwise("regular")
    )
    return (
        yearly_totals.join(authors, "user_id", "left")
        .groupBy("year", status.alias("author_status"))
        .agg(
            F.sum("reviews").alias("review_count"),
            mean_rating(F.sum("star_sum"), F.sum("ratings")).alias("mean_stars"),
            try_divide(F.sum("length"), F.sum("texts")).alias("mean_length"),
        )
    )
