"""Key integrity checks for issues that affect joins between the datasets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, lower, when

from starsift.operators.checks import key_coverage
from starsift.operators.dedupe import (
    COPIES,
    count_copies,
    hash_text_columns,
    duplicate_groups,
)
from starsift.operators.reshape import prepend_literal_columns, union_all
from starsift.operators.skew import forget_partitioning, lookup_join
from starsift.schemas import LONG_TEXT_COLUMNS

PRIMARY_KEYS = {
    "businesses": "business_id",
    "reviews": "review_id",
    "user_profiles": "user_id",
}

# Entities referenced by foreign keys, mapped to their parent tables.
ENTITY_TABLES = {"business": "businesses", "user": "user_profiles"}


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Find raw key values shared by non-identical rows, and list the columns that differ."""

    def has_multiple_values(name: str) -> Column:
        return expr(
            f"count({name}) BETWEEN 1 AND count(*) - 1 OR min({name}) != max({name})"
        )

    counted = count_copies(hash_text_columns(df, *LONG_TEXT_COLUMNS))
    # Most keys are unique, so find duplicates from the key column alone and compare only those rows.
    duplicate_keys = duplicate_groups(df, [key]).select(key)
    versions = forget_partitioning(lookup_join(counted, duplicate_keys, key, "semi"))
    differing_columns = (
        when(has_multiple_values(column), column)
        for column in df.columns
        if column != key
    )
    return (
        versions.groupBy(col(key).alias("id"))
        .agg(
            count("*").alias("versions"),
            F.sum(COPIES).alias("raw_rows"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def find_primary_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``find_key_conflicts`` on every table that has a primary key."""
    return union_all(
        prepend_literal_columns(find_key_conflicts(tables[name], key), table_name=name)
        for name, key in PRIMARY_KEYS.items()
    )


def find_case_collisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ids that differ only by case, flagging those with multiple variants in the parent table."""
    id_occurrences = union_all(
        prepend_literal_columns(
            df.select(col(key).alias("spelling")), entity=entity, listed=name == parent
        )
        for entity, parent in ENTITY_TABLES.items()
        for name, df in tables.items()
        if (key := PRIMARY_KEYS[parent]) in df.columns
    )
    variants = (
        id_occurrences.dropna()
        .groupBy("entity", "spelling")
        .agg(F.max("listed").alias("listed"))
    )
    return (
        variants.groupBy("entity", lower("spelling").alias("id"))
        .agg(
            count("*").alias("spellings"), count_if("listed").alias("listed_spellings")
        )
        .filter(col("spellings") > 1)
        .withColumn("merges_entities", col("listed_spellings") > 1)
    )


def foreign_key_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``key_coverage`` for every foreign key that references a business or a user."""
    return union_all(
        prepend_literal_columns(
            key_coverage(df, tables[parent], key), child_table=name, key_column=key
        )
        for parent in ENTITY_TABLES.values()
        for name, df in tables.items()
        if name != parent and (key := PRIMARY_KEYS[parent]) in df.columns
    )
