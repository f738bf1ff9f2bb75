"""Run streaming jobs on all data in a folder of tables. Pass the same ``store`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.tables import read_tables
from starsift.sources.workspace import new_work_folder
from starsift.streaming import counts, reviews, tips
from starsift.streaming.runtime import stream_table


def stream_upsert_reviews(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Upsert the stream of review updates into a table of the latest version of each review."""
    updates = stream_table(spark, tables, "review_updates")
    job = reviews.upsert_reviews(
        updates, store or new_work_folder(spark, "newest_reviews")
    )
    return job.catch_up().select(*REVIEW_SCHEMA.names, "update_id")


def stream_checkins_by_review_rating(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Update the review report incrementally as reviews arrive."""
    stream = stream_table(spark, tables, "reviews")
    static_dfs = read_tables(spark, tables, "checkins", "businesses")
    job = reviews.review_report(
        stream, *static_dfs, store or new_work_folder(spark, "review_report")
    )
    return job.catch_up()


def stream_review_sessions(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming reviews to detect bursts of activity."""
    stream = stream_table(spark, tables, "reviews")
    return reviews.review_sessions(
        stream, store or new_work_folder(spark, "sessions")
    ).catch_up()


def stream_weekly_checkins(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain check-in counts per business and ISO week as comma-separated date lists arrive."""
    stream = stream_table(spark, tables, "checkins")
    return counts.weekly_checkins(
        stream, store or new_work_folder(spark, "weeks")
    ).catch_up()


def stream_json_line_audit(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain daily counts of unparseable lines and invalid ids as raw JSON lines arrive."""
    stream = stream_table(spark, tables, "json_lines")
    return counts.line_audit(
        stream, store or new_work_folder(spark, "line_audit")
    ).catch_up()


def stream_clean_tips(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Clean incoming tips and deduplicate them across micro-batches."""
    stream = stream_table(spark, tables, "tips")
    return tips.clean_tips(
        stream, store or new_work_folder(spark, "clean_tips")
    ).catch_up()


def stream_checkin_tip_matches(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Join the check-in and tip streams on business and day."""
    streams = (stream_table(spark, tables, table) for table in ("checkins", "tips"))
    job = tips.checkin_tip_matches(*streams, store or new_work_folder(spark, "matches"))
    return job.catch_up()
