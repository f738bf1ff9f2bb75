"""Read and write bucketed Parquet directories, so joins on the bucket key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. Here each directory stores its own bucket spec
and is registered as an external table only while being written or opened. Dropping the table leaves
the files intact.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.session import shuffle_partitions
from starsift.sources import files

_LAYOUT_FILE = "_buckets"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"starsift_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against the warehouse."""
    file_system, path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def write_bucketed(df: DataFrame, folder: str, key: str, **options: str) -> None:
    """Write bucketed Parquet with one bucket per shuffle partition. ``folder`` must not exist.

    A DataFrame that was just grouped by ``key`` therefore produces one file per bucket.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    num_buckets = shuffle_partitions(spark)
    writer = df.write.options(path=_qualify_path(spark, folder), **options).bucketBy(
        num_buckets, key
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet")
    layout = json.dumps(
        {"key": key, "buckets": num_buckets, "columns": df.schema.toDDL()}
    )
    files.write_text(spark, files.join(folder, _LAYOUT_FILE), layout)


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_bucketed``, or plain Parquet if there is no layout file."""
    if not files.exists(spark, files.join(folder, _LAYOUT_FILE)):
        return spark.read.parquet(folder)
    layout = json.loads(files.read_text(spark, files.join(folder, _LAYOUT_FILE)))
    schema_ddl = StructType.fromDDL(layout["columns"]).toDDL()
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY (IDENTIFIER(:key)) "
            f"INTO {int(layout['buckets'])} BUCKETS LOCATION :folder",
            {"key": layout["key"], "folder": _qualify_path(spark, folder)},
        )
        return spark.table(table_name)
