"""Tables with full-row upserts that keep the latest version of each record."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.operators.cleaning import lowercase_ids
from starsift.operators.merge import newest_per_key
from starsift.plans.activity import filter_and_normalize_ids
from starsift.schemas import BUSINESS_UPDATE_SCHEMA
from starsift.sources.stored_table import StoredTable

VERSION_COLUMNS = ("changed_at", "update_id")


def open_upsert_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: str,
    partition: Column | None = None,
) -> StoredTable:
    """Open a table where a key's latest version replaces all its rows, in any arrival order."""
    merge_fn = partial(newest_per_key, keys=[key], version=VERSION_COLUMNS)
    return StoredTable(spark, folder, schema, [key], merge_fn, partition)


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns so that any update supersedes these rows."""
    types = {name: BUSINESS_UPDATE_SCHEMA[name].dataType for name in VERSION_COLUMNS}
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in types.items()}
    )


def upsert_businesses(
    businesses: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Upsert ``updates`` into the business table in ``folder`` and return the table.

    The table is initialized from the deduplicated ``businesses``, which later calls do not read
    again. Updates are idempotent, and the result does not depend on their order or batching.
    """
    table = open_upsert_table(
        businesses.sparkSession, folder, BUSINESS_UPDATE_SCHEMA, "business_id"
    )
    table.start_with(with_null_version(lowercase_ids(businesses.distinct())))
    table.merge(filter_and_normalize_ids(updates, "business_id"))
    return table.read()
