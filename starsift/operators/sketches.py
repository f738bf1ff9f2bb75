"""Single-pass estimates from fixed-size sketches of a ``value`` column, for a few groups.

The values themselves are never shuffled. Each task emits one sketch per group, and these are merged
in two stages, so that no single task has to merge all the sketches of a very large scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    xxhash64,
)

MERGE_TASKS = 256
# 2^14 registers: a standard error of 0.8 percent.
HLL_PRECISION = 14
# A rank error of about 0.04 percentage points.
KLL_SIZE = 8192


def _build_sketches(
    df: DataFrame, keys: Sequence[str], sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    return (
        df.filter(isnotnull("value"))
        .withColumn("_merger", spark_partition_id() % MERGE_TASKS)
        .groupBy(*keys, "_merger")
        .agg(count("*").alias("values"), sketch_agg.alias("sketch"))
        .groupBy(*keys)
        .agg(F.sum("values").alias("values"), merge_agg.alias("sketch"))
    )


def distinct_sketch(column: Column | str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed so empty strings are not skipped."""
    return hll_sketch_agg(xxhash64(column), HLL_PRECISION)


def approx_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number of ``values`` and a distinct count ``estimate`` for each group."""
    sketches = _build_sketches(
        df, keys, distinct_sketch("value"), hll_union_agg("sketch")
    )
    return sketches.select(
        *keys, "values", hll_sketch_estimate("sketch").alias("estimate")
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the integer ``value`` at each ``percent`` per group, with the ``values`` count."""
    sketch_agg = kll_sketch_agg_bigint("value", KLL_SIZE)
    sketches = _build_sketches(
        df, keys, sketch_agg, kll_merge_agg_bigint("sketch", KLL_SIZE)
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), estimates))
    return sketches.select(*keys, "values", quantiles.alias("percent", "value"))


def frequent_values(
    df: DataFrame, keys: Sequence[str], min_support: float
) -> DataFrame:
    """Find each ``value`` making up at least ``min_support`` of its group's ``values``.

    The error in its count ``estimate`` is guaranteed to be below a seventh of that threshold.
    Values are reported from three quarters of the threshold, so there are no false negatives, and
    no false positives below half of it.
    """
    max_items_tracked = lit(math.ceil(20 / min_support))
    sketch_agg = call_function(
        "approx_top_k_accumulate", col("value"), max_items_tracked
    )
    merge_agg = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_support))
    )
    return (
        _build_sketches(df, keys, sketch_agg, merge_agg)
        .select(*keys, "values", inline(top_k).alias("value", "estimate"))
        .filter(col("estimate") >= 0.75 * min_support * col("values"))
    )
