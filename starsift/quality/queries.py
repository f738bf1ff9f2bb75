"""Entry points that run the audits and data quality reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.dedupe import duplicate_groups
from starsift.quality import (
    audits,
    estimates,
    keys,
    near_duplicates,
    profiles,
    reconcile,
)
from starsift.quality.quarantine import quarantine_invalid_rows
from starsift.schemas import DATASET_TABLES, ID_COLUMNS
from starsift.sources.tables import read_raw_tables, read_table, read_tables
from starsift.sources.workspace import new_work_folder


def _read_with_copy_counts(spark: SparkSession, tables: str, dataset: str) -> DataFrame:
    return audits.count_row_copies(
        dataset, read_table(spark, tables, DATASET_TABLES[dataset])
    )


def audit_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """Check types, nulls, open flags, lengths and key uniqueness in businesses."""
    return audits.audit_businesses(_read_with_copy_counts(spark, tables, "business"))


def audit_checkins(spark: SparkSession, tables: str) -> DataFrame:
    """Check for duplicates, overlong ids and unparseable visits in check-ins."""
    return audits.audit_checkins(_read_with_copy_counts(spark, tables, "checkin"))


def audit_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Check duplicates, types, id lengths and key uniqueness in reviews."""
    return audits.audit_reviews(_read_with_copy_counts(spark, tables, "review"))


def audit_users(spark: SparkSession, tables: str) -> DataFrame:
    """Check duplicates, types, id lengths and key uniqueness in users."""
    return audits.audit_users(_read_with_copy_counts(spark, tables, "user"))


def audit_tips(spark: SparkSession, tables: str) -> DataFrame:
    """Check duplicates and types in tips, and count the authors that are known users."""
    users = read_table(spark, tables, "user_profiles")
    return audits.audit_tips(_read_with_copy_counts(spark, tables, "tip"), users)


def missing_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls, placeholders and empty strings in every column of the five datasets."""
    return profiles.profile_missing_values(read_raw_tables(spark, tables))


def rule_violations(spark: SparkSession, tables: str) -> DataFrame:
    """List overlong ids, overlong states and open flags other than 0 and 1."""
    return profiles.find_rule_violations(read_raw_tables(spark, tables))


def overlong_id_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """List the full review records in which any of the three ids is too long."""
    return profiles.rows_with_overlong_ids(read_table(spark, tables, "reviews"))


def duplicate_tip_groups(spark: SparkSession, tables: str) -> DataFrame:
    """List duplicate tips with their occurrence counts."""
    return duplicate_groups(read_table(spark, tables, "tips"))


def quarantine_invalid_reviews(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write valid and invalid reviews separately, and list invalid ones with their failed columns."""
    reviews = read_table(spark, tables, "reviews")
    result = quarantine_invalid_rows(
        reviews, audits.REVIEW_TYPES, store or new_work_folder(spark, "quarantine")
    )
    return result.quarantined.select(*ID_COLUMNS, "date", "failed_columns", "is_bad")


def conflicting_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find primary keys shared by non-identical rows, which inflate report counts."""
    return keys.find_primary_key_conflicts(read_raw_tables(spark, tables))


def id_case_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find ids that collide when lowercased, and flag collisions that merge distinct entities."""
    return keys.find_case_collisions(read_raw_tables(spark, tables))


def foreign_key_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how many referenced businesses and users exist, by exact and case-insensitive match."""
    return keys.foreign_key_coverage(read_raw_tables(spark, tables))


def duplicate_business_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Find places listed under multiple business ids."""
    return near_duplicates.find_duplicate_listings(
        read_table(spark, tables, "businesses")
    )


def city_typo_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Find normalised city names in the same state that differ by a single character."""
    return near_duplicates.city_typo_pairs(read_table(spark, tables, "businesses"))


def city_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a much more frequent spelling for each city name that is likely a typo."""
    return near_duplicates.suggest_city_corrections(
        read_table(spark, tables, "businesses")
    )


def resent_tips(spark: SparkSession, tables: str) -> DataFrame:
    """List tips resent within a minute, which pass through cleaning and inflate report counts."""
    return near_duplicates.find_resent_tips(read_table(spark, tables, "tips"))


def reconcile_business_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each business's stated stars and review count with the reviews table."""
    return reconcile.compare_business_ratings(
        *read_tables(spark, tables, "businesses", "reviews")
    )


def reconcile_user_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each user's stated rating, review count and sign-up date with their reviews."""
    return reconcile.compare_user_ratings(
        *read_tables(spark, tables, "user_profiles", "reviews")
    )


def report_tip_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Count tips by year and reason for exclusion from the tip reports, if any."""
    inputs = read_tables(
        spark, tables, "tips", "checkins", "businesses", "user_profiles"
    )
    return reconcile.count_excluded_tips(*inputs)


def approx_key_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct values in every id column."""
    return estimates.estimate_key_cardinality(read_raw_tables(spark, tables))


def approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find businesses and users that account for a disproportionate share of reviews or tips."""
    post_tables = {
        table: read_table(spark, tables, table) for table in ("reviews", "tips")
    }
    return estimates.find_hot_keys(post_tables)


def approx_user_counter_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of the skewed user counters, for use as outlier thresholds in audits."""
    return estimates.estimate_counter_quantiles(
        read_table(spark, tables, "user_profiles")
    )
