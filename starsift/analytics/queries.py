"""Named analytics queries that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import (
    audiences,
    businesses,
    friends,
    markets,
    members,
    visits,
    wording,
)
from starsift.sources.tables import read_table, read_tables, store_table
from starsift.sources.workspace import new_work_folder


def business_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count check-ins, tips and reviews separately per business and day."""
    return businesses.compute_daily_activity(
        *read_tables(spark, tables, "checkins", "tips", "reviews")
    )


def business_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise all activity in one row per listed business."""
    inputs = read_tables(spark, tables, "businesses", "checkins", "tips", "reviews")
    return businesses.build_scorecard(*inputs)


def business_rating_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly, trailing twelve-month and cumulative mean ratings per business."""
    return businesses.compute_rating_trend(read_table(spark, tables, "reviews"))


def chain_branch_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each branch with the rest of its chain (the reports merge branches by name)."""
    return businesses.compare_branch_ratings(
        *read_tables(spark, tables, "businesses", "reviews")
    )


def category_ratings_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Compare business counts, review counts and mean ratings per state and category."""
    return markets.compute_category_ratings(
        *read_tables(spark, tables, "businesses", "reviews")
    )


def attribute_value_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the frequency and mean rating of each business attribute value."""
    return markets.compute_attribute_ratings(read_table(spark, tables, "businesses"))


def top_businesses_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the five most visited open businesses in every normalised city."""
    return markets.rank_most_visited(
        *read_tables(spark, tables, "businesses", "checkins")
    )


def map_cell_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count businesses and check-ins per grid cell of rounded coordinates."""
    return markets.aggregate_grid_cells(
        *read_tables(spark, tables, "businesses", "checkins")
    )


def nearby_competitors(spark: SparkSession, tables: str) -> DataFrame:
    """Count each open business's open competitors within 500 metres that share a category."""
    return markets.find_competitors(read_table(spark, tables, "businesses"))


def approx_reviewers_by_state_year(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Store mergeable HyperLogLog sketches and estimate distinct reviewers per state and year."""
    sketches = markets.build_author_sketches(
        *read_tables(spark, tables, "reviews", "businesses")
    )
    return markets.estimate_authors(
        store_table(sketches, store or new_work_folder(spark, "authors"))
    )


def checkin_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count each business's check-ins by weekday and hour to show its peak times."""
    return visits.compute_hourly_profile(read_table(spark, tables, "checkins"))


def checkins_outside_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Count check-ins outside the stated opening hours, to find hours that are probably wrong."""
    return visits.count_visits_outside_hours(
        *read_tables(spark, tables, "businesses", "checkins")
    )


def review_latest_checkin(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich reviews with the time since the latest check-in and the past week's check-in count."""
    return visits.summarize_visits_before_reviews(
        *read_tables(spark, tables, "reviews", "checkins")
    )


def member_cohort_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of each sign-up cohort that writes reviews or tips in each year."""
    return members.compute_cohort_activity(
        *read_tables(spark, tables, "user_profiles", "reviews", "tips")
    )


def elite_review_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the reviews written with and without elite status."""
    return members.compare_elite_reviews(
        *read_tables(spark, tables, "reviews", "user_profiles")
    )


def review_words_by_stars(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each word's document frequency in the reviews of each star rating."""
    return wording.count_words_by_stars(read_table(spark, tables, "reviews"))


def friend_links(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the friend lists into edges, flagging unknown users and mutual edges."""
    return friends.links(read_table(spark, tables, "user_profiles"))


def friend_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return friends.find_components(read_table(spark, tables, "user_profiles"))


def friend_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities in the friend graph."""
    return friends.detect_communities(read_table(spark, tables, "user_profiles"))


def friend_influence_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score each user's influence with PageRank on the friend graph."""
    return friends.compute_influence(read_table(spark, tables, "user_profiles"))


def similar_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """List each business's ten most similar businesses by overlap of review and tip authors."""
    return audiences.similar_businesses(*read_tables(spark, tables, "reviews", "tips"))


def ratings_after_friends(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each user's first rating of a business with prior ones by friends and non-friends."""
    return audiences.ratings_after_friends(
        *read_tables(spark, tables, "reviews", "user_profiles")
    )
