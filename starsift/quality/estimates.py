"""Low-cost approximations of the exact audit metrics, also useful for setting audit thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, zeroifnull

from starsift.operators import sketches
from starsift.operators.dedupe import drop_repeats
from starsift.operators.reshape import (
    prepend_literal_columns,
    create_literal_df,
    union_all,
)
from starsift.schemas import ID_COLUMNS, USER_COUNTERS

HOT_KEY_MIN_SHARE = 0.002
PERCENTILES = (25, 50, 75, 90, 99)

_COLUMN_KEYS = ["table_name", "column_name"]


def _id_values(tables: Mapping[str, DataFrame], id_columns: Sequence[str]) -> DataFrame:
    def unpivot_ids(df: DataFrame) -> DataFrame:
        present_columns = [name for name in id_columns if name in df.columns]
        return df.unpivot([], present_columns, "column_name", "value")

    return union_all(
        prepend_literal_columns(unpivot_ids(df), table_name=name)
        for name, df in tables.items()
    )


def estimate_key_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and approximate distinct count of raw values per id column."""
    estimates = sketches.approx_distinct(_id_values(tables, ID_COLUMNS), _COLUMN_KEYS)
    table_columns = [
        (name, key)
        for name in tables
        for key in ID_COLUMNS
        if key in tables[name].columns
    ]
    columns_df = create_literal_df(estimates.sparkSession, table_columns, _COLUMN_KEYS)
    return columns_df.join(estimates, _COLUMN_KEYS, "left").select(
        *_COLUMN_KEYS,
        zeroifnull("values").alias("filled_rows"),
        zeroifnull("estimate").alias("approx_distinct"),
    )


def find_hot_keys(
    tables: Mapping[str, DataFrame], min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find business and user ids making up at least ``min_share`` of a column's non-null values."""
    ids = _id_values(tables, ["business_id", "user_id"]).withColumn(
        "value", lower("value")
    )
    return sketches.frequent_values(ids, _COLUMN_KEYS, min_share).select(
        *_COLUMN_KEYS,
        col("value").alias("id"),
        col("values").alias("filled_rows"),
        col("estimate").alias("approx_rows"),
    )


def estimate_counter_quantiles(
    users: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of each user counter over the deduplicated raw rows."""
    counter_values = drop_repeats(users, USER_COUNTERS).unpivot(
        [], None, "column_name", "value"
    )
    return sketches.approx_quantiles(
        counter_values, ["column_name"], percentiles
    ).select("column_name", "percent", col("values").alias("value_count"), "value")
