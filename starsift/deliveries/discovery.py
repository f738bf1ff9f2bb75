"""Schema inference from a full scan of the delivered lines, without sampling."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lower,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from starsift.functions.json_text import (
    is_json_object,
    json_string,
    json_type,
    parse_object,
    parse_fields_verbatim,
)
from starsift.operators.nested import (
    explode_map_columns,
    require_distinct_names,
    section_map_fields,
)
from starsift.schemas import BUSINESS_SCHEMA, NESTED_COLUMNS
from starsift.sources import files
from starsift.sources.tables import store_table
from starsift.sources.workspace import materialize

COLUMNS_PER_GROUP = 500


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return the inferred type, non-null count and first-seen date per dataset and top-level field.

    A mix of long and double widens to double. Other mixes and all-null fields fall back to string.
    """
    entries = explode(parse_object("raw_line", "map<string,variant>")).alias(
        "field", "value"
    )
    # Types are compared by name, and no type name sorts between "double" and "long".
    min_type, max_type = F.min("type"), F.max("type")
    inferred_type = (
        when(min_type == max_type, min_type)
        .when((min_type == "double") & (max_type == "long"), "double")
        .otherwise("string")
    )
    return (
        lines.select("dataset", "received_at", entries)
        .groupBy("dataset", "field", json_type(col("value")).alias("type"))
        .agg(count("*").alias("lines"), F.min("received_at").alias("first_seen"))
        .groupBy("dataset", "field")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum(when(isnull("type"), 0).otherwise(col("lines"))).alias(
                "filled_lines"
            ),
            F.min("first_seen").cast("date").alias("first_seen"),
        )
    )


class FlatTable(NamedTuple):
    """Flattened businesses, both as column groups that join on ``line_id`` and in long format."""

    column_groups: list[DataFrame]
    filled_cells: DataFrame


def flatten_businesses(
    lines: DataFrame, output_dir: str, columns_per_group: int = COLUMNS_PER_GROUP
) -> FlatTable:
    """Write one row per business object, with a column for each field of attributes and hours.

    ``columns-0`` in ``output_dir`` holds the declared fields and the first ``columns_per_group``
    nested fields. The rest go to ``columns-1`` and so on, with ``line_id`` as the join key.
    Raises ``ColumnCollisionError`` before writing if two columns would share a name.
    """
    declared_fields = [
        field
        for field in BUSINESS_SCHEMA
        if field.name not in ("business_id", *NESTED_COLUMNS)
    ]
    fields = [
        StructField("business_id", VariantType()),
        *declared_fields,
        *section_map_fields(NESTED_COLUMNS),
    ]
    records = materialize(
        lines.filter((col("dataset") == "business") & is_json_object("raw_line"))
        .select(
            "line_id",
            inline(array(parse_fields_verbatim("raw_line", StructType(fields)))),
        )
        .withColumn("business_id", lower(json_string(col("business_id")))),
        "records",
    )
    base_columns = records.drop(*NESTED_COLUMNS).columns
    cells = explode_map_columns(records, ["line_id", "business_id"], NESTED_COLUMNS)
    nested_fields = sorted(cells.select("section", "field").distinct().collect())
    require_distinct_names([*base_columns, *(name for _, name in nested_fields)])
    groups = []
    for start in range(0, max(len(nested_fields), 1), columns_per_group):
        group_fields = nested_fields[start : start + columns_per_group]
        columns = (col(section)[name].alias(name) for section, name in group_fields)
        group = records.select(*(["line_id"] if groups else base_columns), *columns)
        groups.append(
            store_table(group, files.join(output_dir, f"columns-{len(groups)}"))
        )
    return FlatTable(groups, cells.filter(isnotnull("value")))
