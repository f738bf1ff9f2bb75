"""Strict JSON parsing using Spark's built-in parser."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    is_variant_null,
    lit,
    map_values,
    map_zip_with,
    regexp_replace,
    replace,
    rlike,
    schema_of_variant,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

MISTYPED_FIELD = "_mistyped"

# By default the parser treats a record as malformed if a string exceeds 20 million characters, as
# a busy business's check-in list can.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}

STRICT_OPTIONS = {
    **UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Many JSON writers emit NaN and Infinity unquoted.
ALLOW_NAN_OPTIONS = {**STRICT_OPTIONS, "allowNonNumericNumbers": "true"}

# Captures everything before the next number outside a string (group 1) and the number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-(?!\d))*+)([\d.eE+-]++)'
# Matches parser output that may be a reformatted number, or an array or object containing one.
_REFORMATTED_PATTERN = r'^(?:\[|\{"|(?:0|-?\d+\.[\dE-]+|"-?Infinity")\z)'

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SHORT_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,99})(?:\.\d{1,99})?(?:[eE][+-]?\d{1,3})?"
_SCALAR_PATTERN = f"(?:{_STRING_PATTERN}|{_SHORT_NUMBER_PATTERN}|true|false|null)"


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return trim(text) == ""


def is_json_object(
    text: Column | str, dialect: dict[str, str] = STRICT_OPTIONS
) -> Column:
    """Return whether the entire text is a single valid JSON object. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array that ends with a sentinel containing the text's hash. The sentinel is
    the second element only if the text was exactly one value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"mark":'), sentinel, lit("}]"))
    elements = from_json(wrapped, "array<struct<mark:string>>", dialect)
    is_sentinel = transform(
        elements, lambda e: when(e.isNotNull(), e["mark"].eqNullSafe(sentinel))
    )
    return is_sentinel.eqNullSafe(array(lit(False), lit(True)))


def _build_flat_object_pattern(schema: StructType) -> str:
    def build_field_pattern(names: list[str], value_pattern: str) -> str:
        return (
            '"(?:'
            + "|".join(rf"\Q{name}\E" for name in names)
            + ')": ?'
            + value_pattern
        )

    nested = (f for f in schema if isinstance(f.dataType, StructType))
    patterns = [build_field_pattern(schema.names, _SCALAR_PATTERN)]
    patterns += [
        build_field_pattern([f.name], _build_flat_object_pattern(f.dataType))
        for f in nested
    ]
    return r"\{(?:(?:" + "|".join(patterns) + r')(?:, ?(?=")|(?=\})))*+\}'


def is_flat_record(text: Column | str, schema: StructType) -> Column:
    """Return true only if the text is a valid JSON object whose fields are all in the schema.

    This is a regex fast path for objects of scalar values with standard JSON spacing, so false is
    inconclusive. The schema's field names must not require JSON escaping.
    """
    return rlike(text, lit(rf"^{_build_flat_object_pattern(schema)}\z"))


def parse_fields(
    text: Column | str,
    schema: StructType | str,
    dialect: dict[str, str] = STRICT_OPTIONS,
) -> Column:
    """Parse a JSON object into a struct or map.

    A mistyped field becomes null without affecting the others. String fields accept any value as
    JSON text, in which numbers may be reformatted; see ``parse_fields_verbatim``.
    """
    return from_json(
        text, schema, {**dialect, "columnNameOfCorruptRecord": MISTYPED_FIELD}
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _rebuild_struct(
    record: Column, schema: StructType, build_field: Callable[[StructField], Column]
) -> Column:
    return when(
        record.isNotNull(), struct(*(build_field(f).alias(f.name) for f in schema))
    )


def _may_be_reformatted(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return reduce(
            or_, (_may_be_reformatted(value[f.name], f.dataType) for f in dtype)
        )
    if isinstance(dtype, MapType):
        return exists(
            map_values(value), lambda x: _may_be_reformatted(x, dtype.valueType)
        )
    if isinstance(dtype, ArrayType):
        return exists(value, lambda x: _may_be_reformatted(x, dtype.elementType))
    return (
        value.rlike(_REFORMATTED_PATTERN)
        if isinstance(dtype, StringType)
        else lit(False)
    )


def _with_string_array_elements(dtype: DataType, in_array: bool = False) -> DataType:
    """Replace numeric types in arrays with strings, as a quoted number would null the whole array."""
    if isinstance(dtype, StructType):
        fields = (
            StructField(f.name, _with_string_array_elements(f.dataType, in_array))
            for f in dtype
        )
        return StructType(list(fields))
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_string_array_elements(dtype.elementType, in_array=True))
    return StringType() if in_array and isinstance(dtype, NumericType) else dtype


def parse_fields_verbatim(
    text: Column | str, schema: StructType, dialect: dict[str, str] = STRICT_OPTIONS
) -> Column:
    """Like ``parse_fields``, but preserve number formatting in string fields: 1.50 stays 1.50.

    The few affected records are reparsed with every number quoted and wrapped in markers containing
    the text's hash. String fields come from that parse, with the markers and their quotes removed.
    """
    marker = concat(lit("<"), F.hex(xxhash64(text)), lit(">"))
    replacement = concat(lit('$1"'), marker, lit("$2"), marker, lit('"'))
    marker_tokens = (concat(lit('"'), marker), concat(marker, lit('"')), marker)
    quoted_text = regexp_replace(text, _NEXT_NUMBER_PATTERN, replacement)
    reparsed = parse_fields(quoted_text, _with_string_array_elements(schema), dialect)

    def merge(value: Column, quoted: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return _rebuild_struct(
                value, dtype, lambda f: merge(value[f.name], quoted[f.name], f.dataType)
            )
        if isinstance(dtype, MapType):
            return map_zip_with(
                value, quoted, lambda _, a, b: merge(a, b, dtype.valueType)
            )
        if isinstance(dtype, ArrayType):
            return zip_with(value, quoted, lambda a, b: merge(a, b, dtype.elementType))
        if isinstance(dtype, StringType):
            return when(value.isNotNull(), reduce(replace, marker_tokens, quoted))
        return value

    def restore_number_format(parsed: Column) -> Column:
        restored = _evaluate_once(
            reparsed, lambda quoted: merge(parsed, quoted, schema)
        )
        return when(_may_be_reformatted(parsed, schema), restored).otherwise(parsed)

    return _evaluate_once(parse_fields(text, schema, dialect), restore_number_format)


def parse_typed_fields(text: Column | str, schema: StructType) -> Column:
    """Like ``parse_fields``, but string fields also become null on a type mismatch."""

    def to_variant_schema(dtype: DataType) -> DataType:
        if isinstance(dtype, StructType):
            return StructType(
                [StructField(f.name, to_variant_schema(f.dataType)) for f in dtype]
            )
        return VariantType() if isinstance(dtype, StringType) else dtype

    def extract_strings(value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return _rebuild_struct(
                value, dtype, lambda f: extract_strings(value[f.name], f.dataType)
            )
        return json_string(value) if isinstance(dtype, StringType) else value

    return _evaluate_once(
        parse_fields(text, to_variant_schema(schema)),
        lambda record: extract_strings(record, schema),
    )


def parse_object(text: Column | str, schema: StructType | str) -> Column:
    """Apply ``parse_fields`` if the text is a single valid JSON object; otherwise return null."""
    return when(is_json_object(text), parse_fields(text, schema))


def with_mistyped_field(schema: StructType) -> StructType:
    """Append the corrupt record field that ``parse_fields`` populates on a type mismatch."""
    return StructType([*schema.fields, StructField(MISTYPED_FIELD, StringType())])


def json_type(value: Column) -> Column:
    """Return a variant's type: long, double, string, boolean, struct or array; null if it is null."""
    spark_type = schema_of_variant(value)
    return (
        when(value.isNull() | is_variant_null(value), None)
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "long")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "struct")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("double")
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
