"""Read and write Parquet tables at ``<folder>/<table>.parquet``, each a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import DATASET_TABLES, TABLE_SCHEMAS
from starsift.sources import files


def table_path(folder: str, table: str) -> str:
    return files.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five raw datasets, keyed by table name."""
    return {
        table: read_table(spark, folder, table) for table in DATASET_TABLES.values()
    }


def write_table(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write the rows to a Parquet folder that must not exist yet."""
    rows.write.options(**files.WRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by)
    )


def store_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back."""
    write_table(rows, path, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_if_absent(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write the rows as table ``name`` unless a complete write exists, then read the table."""
    spark = rows.sparkSession
    path = files.join(folder, name)
    if not files.is_write_complete(spark, path):
        with files.writing(spark, folder, name) as target_path:
            write_table(rows, target_path, *partition_by)
    return spark.read.schema(rows.schema).parquet(path)
