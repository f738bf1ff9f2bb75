"""Publish and update jobs over a folder of tables. Reuse ``store`` to resume from an earlier run."""

from pyspark.sql import DataFrame, SparkSession

from starsift.maintenance import (
    extracts,
    history,
    publishing,
    review_report,
    upserts,
    warehouse,
)
from starsift.sources.tables import read_raw_tables, read_table, read_tables
from starsift.sources.workspace import new_work_folder


def publish_reviews_by_month(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Publish the cleaned reviews partitioned by month, and summarize each partition."""
    reviews = read_table(spark, tables, "reviews")
    published = publishing.publish_reviews(
        reviews, store or new_work_folder(spark, "reviews")
    )
    return publishing.describe_months(published)


def publish_star_schema(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Build two dimension tables and three fact tables, and count fact rows by state and year."""
    raw = read_raw_tables(spark, tables)
    folder = store or new_work_folder(spark, "warehouse")
    return warehouse.describe_facts(warehouse.publish_warehouse(raw, folder))


def export_state_extracts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Split the raw datasets into one self-contained extract per state, and return row counts."""
    raw = read_raw_tables(spark, tables)
    folder = store or new_work_folder(spark, "extracts")
    return extracts.export_extracts(raw, folder).drop("extract")


def upsert_businesses(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Upsert business updates into the stored business table, and return its main columns."""
    inputs = read_tables(spark, tables, "businesses", "business_updates")
    merged = upserts.upsert_businesses(
        *inputs, store or new_work_folder(spark, "businesses")
    )
    base_cols = ("business_id", "name", "address", "city", "state")
    return merged.select(
        *base_cols, "stars", "review_count", "is_open", "categories", "update_id"
    )


def business_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build the change history of each business's name, stars and open flag from its updates."""
    return history.build_business_history(read_table(spark, tables, "business_updates"))


def refresh_review_report(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored review report with new, late-arriving and edited reviews."""
    inputs = read_tables(
        spark, tables, "checkins", "reviews", "businesses", "review_updates"
    )
    return review_report.refresh_review_report(
        *inputs, store or new_work_folder(spark, "report")
    )
