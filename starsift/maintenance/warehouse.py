"""Build a star schema from the raw datasets, with no row loss or fan-out in dimension joins.

Dimension keys are lowercased IDs, so they are stable across builds. The unknown member's key is
uppercase, so it cannot collide with any other key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    nullif,
    xxhash64,
    year,
)

from starsift.functions.dates import day_of
from starsift.functions.places import repair_state
from starsift.operators.reshape import (
    prepend_literal_columns,
    create_literal_df,
    union_all,
)
from starsift.operators.skew import lookup_join, top_n_per_group
from starsift.parallel import run_in_parallel
from starsift.plans.activity import deduplicate_posts, filter_and_normalize_ids
from starsift.plans.prepared import prepare_checkins
from starsift.sources.tables import store_table, table_path

UNKNOWN_KEY = "UNKNOWN"
DIMENSIONS = ("business", "user")
FACTS = {"checkin": ("business",), "review": DIMENSIONS, "tip": DIMENSIONS}


class KeyIntegrityError(ValueError):
    """Raised when a warehouse key does not match exactly one dimension row."""


def _build_dimension(df: DataFrame, dimension: str, *tie_breakers: Column) -> DataFrame:
    """Deduplicate by ID, keeping the highest review count, and add the unknown member."""
    id_col = f"{dimension}_id"
    key_col = f"{dimension}_key"
    order_by = [desc_nulls_last("review_count"), *tie_breakers, xxhash64(*df.columns)]
    deduplicated = top_n_per_group(
        filter_and_normalize_ids(df, id_col), [id_col], order_by, 1
    )
    members = deduplicated.select(col(id_col).alias(key_col), *df.columns)
    return union_all(
        [members, create_literal_df(df.sparkSession, [(UNKNOWN_KEY,)], [key_col])]
    )


def _resolve_foreign_key(
    fact_df: DataFrame, dim_df: DataFrame, dimension: str
) -> DataFrame:
    key = f"{dimension}_key"
    joined = lookup_join(
        fact_df, dim_df.select(key), col(f"{dimension}_id") == col(key), "left"
    )
    return joined.fillna({key: UNKNOWN_KEY})


def validate_keys(warehouse: Mapping[str, DataFrame]) -> None:
    """Raise ``KeyIntegrityError`` unless each key in every table has exactly one dimension row."""
    foreign_keys = [
        (table, dimension) for table, dims in FACTS.items() for dimension in dims
    ]
    keys = union_all(
        prepend_literal_columns(
            warehouse[table].select(col(f"{dimension}_key").alias("key")),
            dimension=dimension,
            is_member=table == dimension,
        )
        for table, dimension in [*foreign_keys, *zip(DIMENSIONS, DIMENSIONS)]
    )
    match_counts = keys.groupBy("dimension", "key").agg(
        count_if("is_member").alias("members")
    )
    if invalid := match_counts.filter("members != 1").first():
        raise KeyIntegrityError(
            f"{invalid.dimension} {invalid.key!r} has {invalid.members} members"
        )


def publish_warehouse(
    raw: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Build, write and validate the ``DIMENSIONS`` and ``FACTS`` tables, and return them by name.

    Exact duplicate raw rows are dropped. Facts are partitioned by ``year``, derived from ``day``.
    A fact row with a null or unmatched ID keeps that ID and references the unknown member.
    """
    spark = raw["businesses"].sparkSession
    businesses = _build_dimension(
        raw["businesses"], "business", asc_nulls_last("state")
    )
    tables = {
        "business": businesses.withColumn("state", repair_state(col("state"))),
        "user": _build_dimension(raw["user_profiles"], "user"),
        "checkin": prepare_checkins(raw["checkins"]).withColumnRenamed("date", "day"),
        "review": deduplicate_posts(raw["reviews"]).withColumn("day", day_of("date")),
        "tip": deduplicate_posts(raw["tips"]).withColumn("day", day_of("date")),
    }

    def write_dimension(name: str) -> DataFrame:
        return store_table(tables[name], table_path(folder, name))

    def write_fact(name: str) -> DataFrame:
        fact_df = tables[name]
        for dimension in FACTS[name]:
            fact_df = _resolve_foreign_key(fact_df, dim_tables[dimension], dimension)
        with_year = fact_df.withColumn("year", year("day"))
        return store_table(with_year, table_path(folder, name), "year")

    dim_tables = run_in_parallel(spark, DIMENSIONS, write_dimension)
    warehouse = dim_tables | run_in_parallel(spark, FACTS, write_fact)
    validate_keys(warehouse)
    return warehouse


def describe_facts(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct known keys and unknown-key rows by fact table, state and year."""
    facts = union_all(
        prepend_literal_columns(
            warehouse[name].select("year", *(f"{dim}_key" for dim in dims)), fact=name
        )
        for name, dims in FACTS.items()
    )
    states = warehouse["business"].select("business_key", "state")
    keys = {name: col(f"{name}_key") for name in DIMENSIONS}
    unknown = lit(UNKNOWN_KEY)
    grouped = lookup_join(facts, states, "business_key").groupBy(
        "fact", "state", "year"
    )
    return grouped.agg(
        count("*").alias("fact_rows"),
        *(
            count_distinct(nullif(keys[name], unknown)).alias(f"{name}_count")
            for name in keys
        ),
        *(
            count_if(keys[name] == unknown).alias(f"unknown_{name}_rows")
            for name in keys
        ),
    )
