"""Merge strategies for upserting changes into existing rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from starsift.operators.checks import all_of
from starsift.operators.skew import lookup_join

Combine = Callable[[DataFrame], DataFrame]


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, treating nulls as oldest."""
    payload = struct(*(column for column in rows.columns if column not in keys))
    latest = rows.groupBy(*keys).agg(max_by(payload, struct(*version)).alias("newest"))
    return latest.select(*keys, "newest.*").select(*rows.columns)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    value_columns = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )


def add_up(rows: DataFrame, count: str) -> DataFrame:
    """Sum the signed ``count`` column over otherwise identical rows and drop zero totals."""
    keys = [column for column in rows.columns if column != count]
    return sum_per_key(rows, keys).filter(col(count) != 0)


def merge_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], combine: Combine
) -> DataFrame:
    """Upsert ``changes`` into ``target`` using ``combine``; unmatched target rows are unchanged.

    Key comparison is null-safe. The target is not shuffled as long as the set of changed keys is
    small enough for Spark to broadcast.
    """
    changed_keys = changes.select(
        *(col(key).alias(f"_changed_{key}") for key in keys)
    ).distinct()
    join_condition = all_of(col(key).eqNullSafe(col(f"_changed_{key}")) for key in keys)
    unmatched = lookup_join(target, changed_keys, join_condition, "left_anti")
    matched = lookup_join(target, changed_keys, join_condition, "left_semi")
    return unmatched.unionByName(combine(matched.unionByName(changes)))
