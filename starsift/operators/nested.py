"""Flattening of nested data: structs with a declared schema and maps with dynamic keys."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.types import MapType, StringType, StructField

from starsift.operators.reshape import quoted


class ColumnCollisionError(ValueError):
    """Raised when flattening would produce duplicate column names."""


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ColumnCollisionError`` on duplicate names, ignoring case as Spark does."""
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ColumnCollisionError(
            f"flattened column names clash: {', '.join(duplicates)}"
        )


def flatten_structs(rows: DataFrame, *structs: str) -> DataFrame:
    """Replace each given struct with its fields, one level deep and without a prefix."""
    columns = []
    for field in rows.schema:
        value = col(quoted(field.name))
        if field.name in structs:
            columns += [
                (subfield, value[subfield]) for subfield in field.dataType.names
            ]
        else:
            columns.append((field.name, value))
    require_distinct_names(name for name, _ in columns)
    return rows.select(*(value.alias(name) for name, value in columns))


def section_map_fields(sections: Sequence[str]) -> list[StructField]:
    """Return ``map<string, string>`` schema fields for reading JSON objects with unknown keys."""
    return [
        StructField(section, MapType(StringType(), StringType()))
        for section in sections
    ]


def explode_map_columns(
    rows: DataFrame, keys: Sequence[str], map_columns: Sequence[str]
) -> DataFrame:
    """Explode map columns into long format: the keys plus ``section``, ``field`` and ``value``."""
    unpivoted = rows.unpivot(list(keys), list(map_columns), "section", "members")
    return unpivoted.select(
        *keys, "section", explode("members").alias("field", "value")
    )
