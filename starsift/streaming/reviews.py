"""Streaming jobs for reviews and review updates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from starsift.functions.dates import epoch_seconds, time_of
from starsift.maintenance.review_report import ReviewReport
from starsift.maintenance.upserts import open_upsert_table
from starsift.plans import reports
from starsift.plans.activity import deduplicate_posts, filter_and_normalize_ids
from starsift.plans.recipes import tidy_reviews
from starsift.sources.stored_table import StoredTable
from starsift.streaming.runtime import StreamJob, merge_into, output_path

SESSION_GAP_SECONDS = 1800
SESSION_SCHEMA = "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, review_count bigint"


def upsert_reviews(updates: DataFrame, folder: str) -> StreamJob:
    """Clean and upsert reviews, keeping each one's latest version. The table is the only state."""
    cleaned = tidy_reviews(filter_and_normalize_ids(updates, "review_id"))
    table = open_upsert_table(
        updates.sparkSession, output_path(folder), cleaned.schema, "review_id"
    )
    return merge_into(cleaned, table, folder)


def review_report(
    reviews: DataFrame, checkins: DataFrame, businesses: DataFrame, folder: str
) -> StreamJob:
    """Maintain the review report from streaming reviews and static check-ins and businesses."""
    report = ReviewReport(output_path(folder), checkins, businesses)
    ratings = reports.dated_review_stars(reviews)
    return merge_into(
        ratings,
        report.table,
        folder,
        lambda batch_df: report.add(reports.collapse_to_weights(batch_df)),
    )


def join_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most the session gap apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. This limits the window input to 48 rows per user per day at any volume.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("review_count").alias("review_count"),
    ]
    start = epoch_seconds(col("started_at"))
    end = epoch_seconds(col("ended_at"))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_seconds = start - F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("user_id", floor(start / SESSION_GAP_SECONDS).alias("slot"))
        .agg(*aggregations)
        .withColumn("is_new", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("is_new").over(user_window))
        .groupBy("user_id", "session")
        .agg(*aggregations)
        .drop("session")
    )


def review_sessions(reviews: DataFrame, folder: str) -> StreamJob:
    """Maintain each user's sessions by merging in every new review as a single-review session."""
    new_sessions = deduplicate_posts(reviews, "user_id", "date").select(
        "user_id",
        time_of("date").alias("started_at"),
        time_of("date").alias("ended_at"),
        lit(1).alias("review_count"),
    )
    spark = reviews.sparkSession
    table = StoredTable(
        spark, output_path(folder), SESSION_SCHEMA, ["user_id"], join_sessions
    )
    return merge_into(new_sessions.dropna(), table, folder)
