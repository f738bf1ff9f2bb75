"""JSON Lines input and output."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starsift.functions.json_text import UNLIMITED_LENGTH_OPTIONS
from starsift.sources import files


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines. If no schema is given, infer it at the cost of an extra pass."""
    return spark.read.options(**UNLIMITED_LENGTH_OPTIONS).json(path, schema)


def json_writer(rows: DataFrame, single_file: bool = False) -> DataFrameWriter:
    """Return a JSON Lines writer that omits null fields and preserves any sort order.

    ``single_file`` runs the final stage in a single task, so use it only for small outputs.
    """
    writer = (rows.coalesce(1) if single_file else rows).write.format("json")
    return writer.options(ignoreNullFields=True, **files.WRITE_OPTIONS)


def write_json(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines to a directory, failing if it already exists; see ``json_writer``."""
    json_writer(rows, single_file).save(path)


def store_json(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new JSON Lines directory and read it back."""
    write_json(rows, path)
    return read_json(rows.sparkSession, path, rows.schema)
