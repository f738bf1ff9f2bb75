"""Row-wise cleaning steps, meant to be chained with ``DataFrame.transform``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lower, split, substring_index

from starsift.functions.dates import day_of
from starsift.functions.text import or_missing
from starsift.operators.reshape import quoted
from starsift.schemas import ID_COLUMNS


def lowercase_ids(rows: DataFrame, ids: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """Lowercase the given ID columns, skipping any that are absent."""
    return rows.withColumns({name: lower(name) for name in ids if name in rows.columns})


def round_columns(rows: DataFrame, *columns: str, decimals: int = 2) -> DataFrame:
    """Round columns using decimal HALF_UP rounding (ties away from zero): 1.005 becomes 1.01."""
    return rows.withColumns({name: F.round(name, decimals) for name in columns})


def fill_missing_texts(rows: DataFrame) -> DataFrame:
    """Replace nulls and the source's null placeholder with ``NA`` in top-level string columns."""
    return rows.withColumns(
        {
            name: or_missing(col(quoted(name)))
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )


def to_days(rows: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as dates; unparseable values become null."""
    return rows.withColumns({name: day_of(name) for name in columns})


def explode_list(rows: DataFrame, column: str) -> DataFrame:
    """Explode a comma-separated list, keeping duplicate and empty items; null yields no rows."""
    return rows.withColumn(column, explode(split(column, ",")))


def keep_first_item(rows: DataFrame, column: str) -> DataFrame:
    """Replace a comma-separated list with its first item."""
    return rows.withColumn(column, substring_index(column, ",", 1))
