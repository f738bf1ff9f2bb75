"""Queries that run reports, dataset preparation and single cleaning steps on a folder of tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsift.functions.places import normalize_city, title_case_city
from starsift.plans import prepared, reports
from starsift.plans.recipes import COMPATIBLE_RECIPES
from starsift.sources.json_lines import store_json
from starsift.sources.tables import read_table, read_tables
from starsift.sources.workspace import new_work_folder


def _tip_matches(spark: SparkSession, tables: str) -> DataFrame:
    checkins, tips, users = read_tables(
        spark, tables, "checkins", "tips", "user_profiles"
    )
    return reports.tip_matches(reports.visit_weights(checkins), tips, users)


def _tip_report(spark: SparkSession, tables: str, grain: reports.Grain) -> DataFrame:
    listings = reports.listing_weights(read_table(spark, tables, "businesses"))
    return reports.counts_by_user_rating(_tip_matches(spark, tables), listings, grain)


def _review_report(spark: SparkSession, tables: str, grain: reports.Grain) -> DataFrame:
    reviews, checkins, businesses = read_tables(
        spark, tables, "reviews", "checkins", "businesses"
    )
    return reports.counts_by_review_rating(
        reports.review_weights(reviews),
        reports.visit_weights(checkins),
        reports.listing_weights(businesses),
        grain,
    )


def _city_names(
    spark: SparkSession, tables: str, clean: Callable[[str], Column]
) -> DataFrame:
    by_raw_city = read_table(spark, tables, "businesses").groupBy(
        col("city").alias("raw_city")
    )
    city_counts = by_raw_city.agg(count("*").alias("business_rows"))
    return city_counts.select(
        "raw_city", clean("raw_city").alias("city"), "business_rows"
    )


def checkin_tip_detail(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write a sorted report of same-day check-in and tip pairs, with business and author."""
    businesses = read_table(spark, tables, "businesses")
    listings = reports.listing_weights(businesses, *reports.LISTING_DETAILS)
    report = reports.tip_detail(_tip_matches(spark, tables), listings)
    return store_json(report, store or new_work_folder(spark, "tip_detail"))


def checkins_by_user_rating(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write sorted daily counts of check-in and tip pairs by the author's average rating."""
    report = reports.sort_report(_tip_report(spark, tables, "day"))
    return store_json(report, store or new_work_folder(spark, "tip_report"))


def checkins_by_review_rating(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write sorted daily counts of check-in and review pairs by review stars."""
    report = reports.sort_report(_review_report(spark, tables, "day"))
    return store_json(report, store or new_work_folder(spark, "review_report"))


def weekly_checkins_by_user_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Count same-day check-in and tip pairs per ISO week and author's average rating."""
    return _tip_report(spark, tables, "week")


def weekly_checkins_by_review_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Count same-day check-in and review pairs per ISO week and review stars."""
    return _review_report(spark, tables, "week")


def report_first_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five rows of the sorted review report without writing the report."""
    report = _review_report(spark, tables, "day")
    order_by = [*reports.get_sort_columns(report), "OverallStars", reports.REVIEW_STARS]
    return reports.top_n_rows(report, order_by)


def normalize_city_names(spark: SparkSession, tables: str) -> DataFrame:
    """Map each raw city spelling to its name without punctuation, digits and place-type words."""
    return _city_names(spark, tables, normalize_city)


def title_case_city_names(spark: SparkSession, tables: str) -> DataFrame:
    """Map each raw city spelling to a display name that keeps all its words."""
    return _city_names(spark, tables, title_case_city)


def checkin_first_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Reduce each distinct check-in list to the date of its first entry, as in legacy outputs."""
    return COMPATIBLE_RECIPES["checkin"](read_table(spark, tables, "checkins"))


def compatible_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """Clean businesses to match legacy outputs, keeping duplicate rows."""
    return COMPATIBLE_RECIPES["business"](read_table(spark, tables, "businesses"))


def compatible_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Clean reviews to match legacy outputs, preserving the case of ids."""
    return COMPATIBLE_RECIPES["review"](read_table(spark, tables, "reviews"))


def compatible_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Clean tips to match legacy outputs, preserving the case of the author's id."""
    return COMPATIBLE_RECIPES["tip"](read_table(spark, tables, "tips"))


def prepared_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare businesses for reports: normalise them, keeping nulls and duplicates."""
    return prepared.prepare_businesses(read_table(spark, tables, "businesses"))


def prepared_checkins(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare check-ins for reports: explode them into one dated row per visit."""
    return prepared.prepare_checkins(read_table(spark, tables, "checkins"))


def prepared_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare reviews for reports: deduplicate, parse dates and fill missing strings."""
    return prepared.prepare_posts(read_table(spark, tables, "reviews"))


def prepared_users(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare users for reports: deduplicate, lowercase ids and fill missing strings."""
    return prepared.prepare_users(read_table(spark, tables, "user_profiles"))


def prepared_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare tips for reports: deduplicate, parse dates and fill missing strings."""
    return prepared.prepare_posts(read_table(spark, tables, "tips"))
