"""Narrow views of the activity in the raw datasets, shared by analyses and models.

In every view, exact duplicate raw rows count once and ids are lowercased but not trimmed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from starsift.functions.dates import day_of, time_of
from starsift.functions.places import repair_state
from starsift.functions.ratings import rating_totals
from starsift.operators.cleaning import explode_list, lowercase_ids
from starsift.operators.dedupe import deduplicate_list_rows, drop_repeats


def filter_and_normalize_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    """Drop rows with a null in any of ``id_columns`` and lowercase ids. Duplicates are kept."""
    for column in id_columns:
        df = df.filter(col(column).isNotNull())
    return lowercase_ids(df)


def business_states(businesses: DataFrame) -> DataFrame:
    """Return the distinct repaired, non-null states of each business."""
    with_state = filter_and_normalize_ids(businesses, "business_id").filter(
        isnotnull("state")
    )
    return with_state.select(
        "business_id", repair_state(col("state")).alias("state")
    ).distinct()


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reviews or tips and select the given columns."""
    return lowercase_ids(drop_repeats(posts, columns))


def dated_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and a nullable ``day`` for each distinct review or tip."""
    return deduplicate_posts(posts, *columns, "date").select(
        *columns, day_of("date").alias("day")
    )


def visit_lists(checkins: DataFrame) -> DataFrame:
    """Return the distinct check-in rows that have a business id, without exploding their visits."""
    return filter_and_normalize_ids(
        deduplicate_list_rows(checkins, "date"), "business_id"
    )


def dated_visits(checkins: DataFrame) -> DataFrame:
    """Return (business_id, day) for every visit where both are non-null."""
    visits = explode_list(visit_lists(checkins), "date")
    return visits.select("business_id", day_of("date").alias("day")).dropna()


def explode_timed_visits(checkin_lists: DataFrame) -> DataFrame:
    """Explode the output of ``visit_lists`` into one row per visit with a non-null ``time``."""
    visits = explode_list(checkin_lists, "date").withColumn("time", time_of("date"))
    return visits.drop("date").dropna(subset=["time"])


def visit_totals(checkins: DataFrame) -> DataFrame:
    """Count the visits with a valid date for each business."""
    return (
        dated_visits(checkins)
        .groupBy("business_id")
        .agg(count("*").alias("checkin_count"))
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Return the review count, rating count and rating sum for each business."""
    return (
        deduplicate_posts(reviews, "business_id", "stars")
        .groupBy("business_id")
        .agg(count("*").alias("reviews"), *rating_totals())
    )
