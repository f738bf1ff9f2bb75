"""Helpers for unioning and exploding DataFrames and aliasing columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_counted(df: DataFrame, column: str, count: str) -> DataFrame:
    """Explode an array to one row per distinct non-null item and its ``count``, with no shuffle."""
    items, boundaries = col(column), col("_edges")
    # Indices in the sorted array where a run of equal items starts or the last run ends.
    run_boundaries = F.filter(
        sequence(lit(0), array_size(items)),
        lambda index: ~get(items, index).eqNullSafe(get(items, index - 1)),
    )
    runs = transform(
        F.slice(boundaries, 2, array_size(boundaries)),
        lambda end, i: struct(
            items[end - 1].alias(column), (end - boundaries[i]).alias(count)
        ),
    )
    other_columns = [name for name in df.columns if name != column]
    with_boundaries = df.withColumn(column, sort_array(items)).withColumn(
        "_edges", run_boundaries
    )
    return with_boundaries.select(*other_columns, inline(runs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = (struct(*map(lit, row)) for row in rows)
    return spark.tvf.inline(array(*structs)).toDF(*columns)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name with backticks so it is not parsed as a nested field path."""
    return "`" + name.replace("`", "``") + "`"
