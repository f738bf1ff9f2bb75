"""Helpers to read corpus tables, materialize intermediate results and preserve input columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starsift.operators.reshape import alias_columns
from starsift.session import session_settings
from starsift.sources.tables import table_path
from starsift.sources.workspace import materialize

# Shuffle files are no longer needed once a result is written. By default they remain until the next
# garbage collection, so a job's successive shuffles of the corpus would accumulate on disk.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(folder, table))


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss, and read it back."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, replacing fields with the same name."""
    passthrough = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough),
        *alias_columns(new_columns)
    )
