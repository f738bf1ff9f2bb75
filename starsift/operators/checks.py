"""Data-quality checks.

Most checks are named aggregate expressions, so ``run_checks`` can evaluate them in a single pass.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    lower,
    when,
)

from starsift.functions.dates import day_of
from starsift.operators.reshape import alias_columns, union_all

CHECK_SCHEMA = "check_name string, value bigint"

Checks = dict[str, Column]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def fails_type_check(column: str, type_name: str) -> Column:
    """Return whether the value is null or cannot be cast to the SQL type."""
    value = day_of(column) if type_name == "date" else col(column).try_cast(type_name)
    return value.isNull()


def exceeds_max_length(columns: Iterable[str], max_length: int) -> Column:
    """Return whether any of the columns is longer than ``max_length`` characters."""
    return any_of(length(column) > max_length for column in columns)


def is_disallowed_value(column: str, allowed: Iterable) -> Column:
    """Return whether the value is not in ``allowed``. Null is not a violation."""
    return ~col(column).isin(*allowed)


def count_where(condition: Column, weight: Column | int = 1) -> Column:
    """Count the rows that match the condition, weighted by ``weight``."""
    return coalesce(F.sum(when(condition, weight)), lit(0))


def conformance_checks(
    types: Mapping[str, str], unit: str = "rows", weight: Column | int = 1
) -> Checks:
    """Count total, valid (no type check fails), invalid (any fails) and bad (all fail) rows."""
    failures = [
        fails_type_check(column, type_name) for column, type_name in types.items()
    ]
    total = count_where(lit(True), weight)
    invalid = count_where(any_of(failures), weight)
    return {
        f"total_{unit}": total,
        f"valid_{unit}": total - invalid,
        f"bad_{unit}": count_where(all_of(failures), weight),
        f"invalid_{unit}": invalid,
    }


def key_uniqueness_checks(key: str) -> Checks:
    """Count non-null and distinct key values; the counts match if the key is unique."""
    return {"filled_ids": count(key), "distinct_ids": count_distinct(key)}


def null_count_checks(columns: Iterable[str], weight: Column | int = 1) -> Checks:
    """Count the nulls in each column."""
    return {f"null_{column}": count_where(isnull(column), weight) for column in columns}


def as_check_rows(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of counts into (check_name, value) rows."""
    return metrics.unpivot([], metrics.columns, "check_name", "value")


def run_checks(df: DataFrame, checks: Checks) -> DataFrame:
    """Evaluate the checks in one aggregation and return (check_name, value) rows."""
    counts = {name: check.cast("long") for name, check in checks.items()}
    return as_check_rows(df.agg(*alias_columns(counts)))


def key_coverage(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting the child keys found in the parent, exactly and case-insensitively.

    Uses a union and aggregation instead of a join, so a hot key is reduced to one row per task.
    """
    all_keys = union_all(
        [
            child.select(key, lit(1).alias("rows"), lit(False).alias("listed")),
            parent.select(key, lit(0).alias("rows"), lit(True).alias("listed")),
        ]
    )
    child_rows = col("rows")
    in_parent = col("listed")
    has_key = col(key).isNotNull()
    totals = [F.sum(child_rows).alias("rows"), F.max(in_parent).alias("listed")]
    exact_keys = all_keys.groupBy(key).agg(*totals)
    normalized_keys = exact_keys.groupBy(lower(key).alias(key)).agg(
        *totals,
        count_if(child_rows > 0).alias("spellings"),
        count_if((child_rows > 0) & in_parent).alias("exact"),
    )
    return normalized_keys.agg(
        count_where(has_key, col("spellings")).alias("distinct_keys"),
        count_where(has_key, col("exact")).alias("found_exact"),
        count_where(has_key & in_parent, col("spellings")).alias("found_ignoring_case"),
        count_where(has_key & ~in_parent, child_rows).alias("orphan_rows"),
        count_where(~has_key, child_rows).alias("null_rows"),
    )
