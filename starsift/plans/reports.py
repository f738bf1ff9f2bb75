"""Reports that join check-ins to tips and reviews on business and day.

``CntCheckIn`` counts pairs, not visits: two visits and two reviews with the same rating give 4, and
duplicate business or user ids fan out further. Results are grouped by business name and rating, so
branches of a chain with the same rating are merged.

Pairs are counted without being materialised. Each side is pre-aggregated per business and day, and
the counts are joined and multiplied (Yan and Larson, "Eager Aggregation and Lazy Aggregation",
1995), so the cost of even the busiest business is bounded by its number of days.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, weekofyear, year

from starsift.functions.dates import iso_year
from starsift.operators.cleaning import lowercase_ids
from starsift.operators.skew import (
    COPY_NUMBER,
    lookup_join,
    repeat_rows,
    sort_with_hash_tiebreak,
)
from starsift.plans.prepared import (
    prepare_businesses,
    prepare_checkins,
    prepare_posts,
    prepare_users,
)

Grain = Literal["day", "week"]

WEIGHT = "weight"
BUSINESS_DAY_KEYS = ["business_id", "date"]
LISTING_DETAILS = ("address", "city", "state")
PAIR_COUNT = "CntCheckIn"
REVIEW_STARS = "ReviewStars"
AUTHOR_STARS = "AverageStarGivenByUser"


def collapse_to_weights(df: DataFrame) -> DataFrame:
    """Collapse identical prepared rows into one, with their row count as ``weight``.

    Ids are lowercased again because the placeholder for a missing id also matches
    case-insensitively.
    """
    return lowercase_ids(df).groupBy(*df.columns).agg(F.count("*").alias(WEIGHT))


def join_weighted(
    left: DataFrame, right: DataFrame, keys: list[str], hot: bool = True
) -> DataFrame:
    """Join two weighted DataFrames and multiply their weights.

    Pass ``hot=False`` when the join keys cannot be skewed, which saves a shuffle.
    """
    right = right.withColumnRenamed(WEIGHT, "_factor")
    joined = lookup_join(left, right, keys) if hot else left.join(right, keys)
    return joined.withColumn(WEIGHT, col(WEIGHT) * col("_factor")).drop("_factor")


def visit_weights(checkins: DataFrame) -> DataFrame:
    """Count visits per business and day."""
    return collapse_to_weights(prepare_checkins(checkins))


def listing_weights(businesses: DataFrame, *detail_columns: str) -> DataFrame:
    """Count business rows per id, name, stars and any ``detail_columns``."""
    return collapse_to_weights(
        prepare_businesses(businesses).select(
            "business_id", "name", "stars", *detail_columns
        )
    )


def dated_review_stars(reviews: DataFrame) -> DataFrame:
    """Return the business, day and stars of each distinct raw review."""
    prepared = prepare_posts(reviews, [*BUSINESS_DAY_KEYS, "stars"])
    return prepared.withColumnRenamed("stars", REVIEW_STARS)


def review_weights(reviews: DataFrame) -> DataFrame:
    """Count distinct raw reviews per business, day and stars."""
    return collapse_to_weights(dated_review_stars(reviews))


def tip_matches(visits: DataFrame, tips: DataFrame, users: DataFrame) -> DataFrame:
    """Join tips to same-day visits and to their authors' user rows, returning weighted matches."""
    tip_weights = collapse_to_weights(
        prepare_posts(tips, [*BUSINESS_DAY_KEYS, "user_id"])
    )
    authors = collapse_to_weights(
        prepare_users(users, ["user_id", "name", "average_stars"])
    )
    same_day_pairs = join_weighted(tip_weights, visits, BUSINESS_DAY_KEYS)
    return join_weighted(
        same_day_pairs, authors.withColumnRenamed("name", "user_name"), ["user_id"]
    )


def count_pairs(
    pairs: DataFrame, rating_column: str, grain: Grain = "day"
) -> DataFrame:
    """Sum pair weights per business name, business stars, period and ``rating_column``.

    At daily grain, the ISO week is reported with the calendar year: 2021-01-01 is week 53 of 2021.
    At weekly grain, the ISO year is used, so that day falls in week 53 of 2020.
    """
    week = weekofyear("date").alias("Week")
    period_columns = {
        "day": [col("date").alias("CheckinDate"), week, year("date").alias("Year")],
        "week": [iso_year("date").alias("Year"), week],
    }[grain]
    business_columns = [
        col("name").alias("BusinessName"),
        col("stars").alias("OverallStars"),
    ]
    return pairs.groupBy(*business_columns, *period_columns, rating_column).agg(
        F.sum(WEIGHT).alias(PAIR_COUNT)
    )


def get_sort_columns(report: DataFrame) -> tuple[str, str]:
    """Return the business name and date columns that a daily report is sorted by."""
    is_detail = PAIR_COUNT not in report.columns
    return ("name", "checkinDate") if is_detail else ("BusinessName", "CheckinDate")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by business name and then day, nulls first."""
    return sort_with_hash_tiebreak(report, *get_sort_columns(report))


def tip_detail(matches: DataFrame, listings: DataFrame) -> DataFrame:
    """Join ``tip_matches`` to listings with ``LISTING_DETAILS``; emit one row per pair, sorted."""
    weighted = join_weighted(matches, listings, ["business_id"]).select(
        "name",
        "business_id",
        *LISTING_DETAILS,
        "stars",
        col("date").alias("checkinDate"),
        "user_name",
        "average_stars",
        WEIGHT,
    )
    return repeat_rows(weighted, WEIGHT, get_sort_columns(weighted)).drop(COPY_NUMBER)


def counts_by_user_rating(
    matches: DataFrame, listings: DataFrame, grain: Grain = "day"
) -> DataFrame:
    """Count the pairs in ``tip_matches`` by the average rating of the tip's author."""
    pairs = join_weighted(matches, listings, ["business_id"])
    return count_pairs(
        pairs.withColumnRenamed("average_stars", AUTHOR_STARS), AUTHOR_STARS, grain
    )


def counts_by_review_rating(
    reviews: DataFrame, visits: DataFrame, listings: DataFrame, grain: Grain = "day"
) -> DataFrame:
    """Count the pairs of weighted reviews and same-day visits by review stars."""
    same_day_pairs = join_weighted(reviews, visits, BUSINESS_DAY_KEYS, hot=False)
    return count_pairs(
        join_weighted(same_day_pairs, listings, ["business_id"]), REVIEW_STARS, grain
    )


def top_n_rows(report: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in sort order, numbered from 1, without a full sort."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return report.orderBy(*order_by).limit(count).select(position, "*")
