"""Queries that load and inspect the delivered JSON lines in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.deliveries import discovery, loading
from starsift.sources.tables import read_table
from starsift.sources.workspace import new_work_folder


def load_json_delivery(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Load the lines into five typed tables and a quarantine, and return line counts per file."""
    lines = read_table(spark, tables, "json_lines")
    return loading.load_delivery(lines, store or new_work_folder(spark, "delivery"))[
        "account"
    ]


def read_review_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the review lines with a status for each, keeping the valid fields of mistyped lines."""
    return loading.read_lines(read_table(spark, tables, "json_lines"), "review")


def flatten_business_lines(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write businesses with one column per attribute and weekday found; return populated cells."""
    lines = read_table(spark, tables, "json_lines")
    flat = discovery.flatten_businesses(
        lines, store or new_work_folder(spark, "flat_businesses")
    )
    return flat.filled_cells


def infer_json_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each dataset's schema from all its lines, with the date each field first appeared."""
    return discovery.infer_fields(read_table(spark, tables, "json_lines"))
