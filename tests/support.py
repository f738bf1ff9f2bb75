"""Helpers for building small test inputs and comparing results."""

import json
import math
import textwrap
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.definitions import with_definitions
from starsift.schemas import DATASET_TABLES, TABLE_SCHEMAS
from starsift.sources.raw_files import RawFiles
from starsift.sources.tables import table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(schema.names, r)) for r in rows), schema), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[name]), TABLE_SCHEMAS[name]
    )


def append_parquet_file(folder: Path, name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table."""
    table_dir = Path(table_path(str(folder), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(rows, TABLE_SCHEMAS[name]),
        table_dir / f"part-{part_index}.parquet",
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all known tables as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def write_json_lines(path: Path, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows))
    return str(path)


def write_raw_files(folder: Path, rows_by_table: dict[str, list[dict]]) -> RawFiles:
    """Write the five raw datasets, keyed by table name, as JSON Lines files."""
    names = DATASET_TABLES.values()
    return RawFiles(
        *(
            write_json_lines(folder / f"{name}.json", rows_by_table[name])
            for name in names
        )
    )


def read_json_lines(folder: Path | str) -> list[dict]:
    """Read the records from a directory's part files, in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(sql: str, tables_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over a directory of tables and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(tables_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def fetch_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Return the rows of a query that may reference the library's SQL definitions."""
    return run_sql(with_definitions(textwrap.dedent(sql)), tables_dir)[1]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [
                f"{value + 0.0:.7g}" if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows = _sort_rows(actual.collect())
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result."""
    expected_dtypes, expected_rows = run_sql(sql, tables_dir)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(actual, expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
