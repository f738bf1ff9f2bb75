"""Running aggregates over ordered groups of any size.

A plain window function processes each group in a single task. Here the rows are first
range-partitioned into evenly sized slices, so a large group spans many slices. Windows run within
each slice, and the contribution of the group's other slices is joined in as a single carry row.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from starsift.operators.reshape import alias_columns
from starsift.sources.workspace import materialize

_SLICE = "_slice"


def _add(a: Column, b: Column) -> Column:
    return coalesce(a, lit(0)) + coalesce(b, lit(0))


# Maps each name to its aggregate function and a function that combines two partial results.
_FUNCTIONS = {"sum": (F.sum, _add), "min": (F.min, least), "max": (F.max, greatest)}


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding rows or, if ``later``, the following rows.

    The current row is excluded. For an empty frame, sum is 0 and min and max are null.
    """

    function: Literal["sum", "min", "max"]
    value: Column
    later: bool = False


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_by``, and tag each row with its slice ID."""
    partitioned = df.repartitionByRange(*keys, *order_by, xxhash64(*df.columns))
    # Range boundaries are sampled, so materialize to give both downstream branches the same slices.
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "slices")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of non-null ``keys``, ascending by ``order_by``."""
    return aggregate_over_slices(
        assign_slices(df, keys, order_by), keys, order_by, **aggregates
    ).drop(_SLICE)


def aggregate_over_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to the output of ``assign_slices``.

    Unlike ``with_running_aggregates``, this keeps the slice ID so several passes can share one sort.
    """
    slice_totals, carry_exprs, results = {}, {}, {}
    for name, (function, value, descending) in aggregates.items():
        aggregate, combine = _FUNCTIONS[function]
        direction = desc if descending else asc
        frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        group_window = frame.partitionBy(*keys).orderBy(direction(_SLICE))
        slice_window = frame.partitionBy(*keys, _SLICE).orderBy(
            *map(direction, order_by)
        )
        carry_column = f"_carried_{name}"
        slice_totals[carry_column] = aggregate(value)
        carry_exprs[carry_column] = aggregate(carry_column).over(group_window)
        results[name] = combine(col(carry_column), aggregate(value).over(slice_window))

    # Only groups that cross a slice boundary have a carry row, so there are at most two per slice.
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*alias_columns(slice_totals))
        .withColumns(carry_exprs)
        .dropna(how="all", subset=list(carry_exprs))
    )
    joined = sliced.join(broadcast(carry_rows), [*keys, _SLICE], "left")
    return joined.select(*sliced.columns, *alias_columns(results))
