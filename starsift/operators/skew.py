"""Skew-resistant joins, group aggregates and row expansion for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starsift.operators.reshape import alias_columns
from starsift.session import shuffle_partitions

COPY_NUMBER = "copy_number"
COPIES_PER_CHUNK = 10_000

_ALL_PARTITIONS = 2**24


def forget_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a no-op coalesce.

    Adaptive query execution (AQE) splits a skewed join key only if both sides come directly from a
    shuffle and the next operator does not rely on the join's partitioning. Grouping by the join key
    just before or after the join therefore silently disables skew handling. Calling this between
    the aggregation and the join re-enables it.
    """
    return df.coalesce(_ALL_PARTITIONS)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed fact table to a smaller, usually aggregated, lookup table.

    Spark broadcasts the lookup table if it is below the session's broadcast threshold, and
    otherwise shuffles both sides and splits the hot keys.
    """
    return facts.join(forget_partitioning(lookup), on, how)


def salted_join(
    skewed: DataFrame, replicated: DataFrame, keys: list[str], salts: int
) -> DataFrame:
    """Inner join on salted keys, hashing each key's ``skewed`` rows into ``salts`` buckets.

    Intended for streams, where AQE cannot split a key. The ``replicated`` rows are copied to every
    bucket.
    """
    skewed = skewed.withColumn("_salt", pmod(F.hash(*skewed.columns), salts))
    replicated = replicated.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return skewed.join(replicated, [*keys, "_salt"]).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; rows with a null key are dropped.

    A window would move a whole group into one task, so this uses partial aggregation and joins the
    result back.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*alias_columns(aggregates)), keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``position``.

    Spark also applies a row number limit before the shuffle, so each task emits at most ``count``
    rows per group, however large the group is.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def repeat_rows(
    df: DataFrame, count_column: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``count_column`` times (at least once), numbering copies in ``copy_number``.

    Large counts are split into chunks that are repartitioned before they are exploded. With
    ``order_by``, the chunks are sorted, so the result is sorted without shuffling exploded rows.
    """
    first_copy = col("_first_copy")
    num_partitions = shuffle_partitions(df.sparkSession)
    chunks = df.withColumn(
        "_first_copy", explode(sequence(lit(1), count_column, lit(COPIES_PER_CHUNK)))
    )
    if order_by:
        range_partitioned = chunks.repartitionByRange(
            num_partitions, *order_by, xxhash64(*chunks.columns)
        )
        chunks = range_partitioned.sortWithinPartitions(*order_by)
    else:
        chunks = chunks.repartition(num_partitions, *chunks.columns)
    copy_numbers = sequence(
        first_copy, least(first_copy + (COPIES_PER_CHUNK - 1), count_column)
    )
    return chunks.withColumn(COPY_NUMBER, explode(copy_numbers)).drop(
        "_first_copy", count_column
    )


def sort_with_hash_tiebreak(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort globally, breaking ties by a row hash so that a long run of ties spans many tasks."""
    return df.orderBy(*order_by, xxhash64(*df.columns))
