"""Infer a JSON Lines schema from all records in a single aggregation.

Mixed integer and fractional values widen to double. Any other type conflict, or an all-null field,
falls back to string, which can hold any value as JSON text. The same rules apply to nested types.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    parse_json,
    schema_of_variant,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starsift.functions.json_text import parse_object

# Spark cannot write an empty struct. This field is always null, so the struct is written as ``{}``.
PLACEHOLDER_FIELD = "_no_member"

_OBJECT_OR_QUOTED_NAME = re.compile(r"OBJECT<|(`[^`]*`)")


def _column_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, _column_type(field.dataType)) for field in data_type
        ]
        return StructType(fields or [StructField(PLACEHOLDER_FIELD, StringType())])
    if isinstance(data_type, ArrayType):
        return ArrayType(_column_type(data_type.elementType))
    if isinstance(data_type, (VariantType, NullType)):
        return StringType()
    return DoubleType() if isinstance(data_type, DecimalType) else data_type


def infer_types(
    lines: DataFrame, column: str, struct_fields: Collection[str] = ()
) -> dict[str, DataType]:
    """Infer the type of every field that appears in any line, sorted by field name.

    Lines that are not a single JSON object are ignored. Fields in ``struct_fields`` are always
    inferred as structs, even if they contain non-object values.
    """
    entries = lines.select(explode(parse_object(column, "map<string,variant>")))
    is_type_mismatch = col("key").isin(*struct_fields) & ~schema_of_variant(
        "value"
    ).startswith("OBJECT")
    value = when(is_type_mismatch, parse_json(lit("{}"))).otherwise(col("value"))
    merged_types = entries.groupBy("key").agg(schema_of_variant_agg(value))
    field_types = {}
    for name, variant_schema in sorted(merged_types.collect()):
        ddl = _OBJECT_OR_QUOTED_NAME.sub(
            lambda match: match[1] or "STRUCT<", variant_schema
        )
        field_types[name] = _column_type(DataType.fromDDL(ddl))
    return field_types
