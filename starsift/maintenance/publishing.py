"""Publish cleaned reviews as a Parquet table partitioned by month."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, substring

from starsift.functions.dates import day_of
from starsift.plans.recipes import RECIPES
from starsift.sources import files
from starsift.sources.tables import write_table

UNKNOWN_MONTH = "unknown"


def publish_reviews(
    reviews: DataFrame, folder: str, months: Collection[str] | None = None
) -> DataFrame:
    """Publish all months, or only the given ``yyyy-MM`` months, and return the full table.

    Other partitions are unchanged. Old partitions are swapped out only after the new data is staged.
    """
    spark = reviews.sparkSession
    month = coalesce(substring(day_of("date").cast("string"), 1, 7), lit(UNKNOWN_MONTH))
    selected = reviews.withColumn("month", month)
    if months is not None:
        selected = selected.filter(col("month").isin(*months))
    # Rebalance so that small months produce one file and large months are split across tasks.
    cleaned = RECIPES["review"](selected).hint("rebalance", "month")

    if files.exists(spark, folder):
        replacement = files.StagedReplacement(spark, folder)
        write_table(cleaned, replacement.staging, "month")
        names = {
            *files.list_children(spark, folder),
            *files.list_children(spark, replacement.staging),
        }
        for name in sorted(names):
            column, _, value = name.partition("=")
            if column == "month" and (months is None or value in months):
                replacement.swap_in(name)
    else:
        write_table(cleaned, folder, "month")
    return spark.read.schema(cleaned.schema).parquet(folder)


def describe_months(published: DataFrame) -> DataFrame:
    """Return the review count, distinct business count and date range for each published month."""
    return published.groupBy("month").agg(
        count("*").alias("review_count"),
        count_distinct("business_id").alias("business_count"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
