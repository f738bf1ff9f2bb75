"""Read the raw JSON Lines datasets, preserving undeclared fields.

Declared fields are parsed with their declared types. Undeclared fields, whether top-level or nested
in ``attributes`` and ``hours``, are kept as strings. A non-blank line that is not a single JSON
object is malformed: it is excluded from the records, counted, and returned unchanged.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    create_map,
    explode,
    inline,
    json_object_keys,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from starsift.functions.json_text import (
    ALLOW_NAN_OPTIONS,
    is_blank,
    is_json_object,
    is_flat_record,
    parse_fields,
    parse_fields_verbatim,
)
from starsift.operators.nested import section_map_fields
from starsift.schemas import DATASET_SCHEMAS, NESTED_COLUMNS, SIGNUP_COLUMN
from starsift.sources.json_lines import read_json

logger = logging.getLogger(__name__)

_TOP, _BROKEN = "top", "broken"


class RawDataset(NamedTuple):
    """Parsed records and malformed lines, with data quality counts for the audit in ``findings``."""

    records: DataFrame
    broken_lines: DataFrame
    findings: dict[str, int]


def _is_record() -> Column:
    return is_json_object("value", ALLOW_NAN_OPTIONS)


def _parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    record = parse_fields_verbatim("value", schema, ALLOW_NAN_OPTIONS)
    return lines.filter(_is_record()).select(inline(array(record)))


def _profile_lines(
    lines: DataFrame, schema: StructType, nested_columns: list[str]
) -> dict[str, dict[str, int]]:
    """Count the malformed lines and the lines with each undeclared top-level or nested field."""
    undeclared = {_TOP: array_except(json_object_keys("value"), lit(schema.names))}
    parsed = parse_fields(
        "value", StructType(section_map_fields(nested_columns)), ALLOW_NAN_OPTIONS
    )
    for column in nested_columns:
        non_null_keys = map_keys(
            map_filter(parsed[column], lambda _, value: value.isNotNull())
        )
        undeclared[column] = array_except(
            non_null_keys, lit(schema[column].dataType.names)
        )
    undeclared_map = map_from_arrays(lit(list(undeclared)), array(*undeclared.values()))
    malformed_map = create_map(lit(_BROKEN), lit([_BROKEN]))
    candidates = lines.filter(~is_flat_record("value", schema))
    issues = candidates.select(
        explode(when(_is_record(), undeclared_map).otherwise(malformed_map))
    )
    counts = issues.select("key", explode("value")).groupBy("key", "col").count()
    profile = {category: {} for category in (*undeclared, _BROKEN)}
    for category, name, count in counts.collect():
        profile[category][name] = count
    return profile


def _extend_schema(
    schema: StructType, names: Iterable[str], dropped: list[str]
) -> StructType:
    """Add a string field per new name, appending case-only name collisions to ``dropped``."""
    fields = {field.name.lower(): field for field in schema}
    for name in sorted(names):
        if (
            fields.setdefault(name.lower(), StructField(name, StringType())).name
            != name
        ):
            dropped.append(name)
    return StructType(list(fields.values()))


def read_dataset(
    spark: SparkSession, dataset: str, path: str, signup_field: str = SIGNUP_COLUMN
) -> RawDataset:
    """Read a file, folder or glob, after one profiling pass to find fields and malformed lines.

    Spark resolves names case-insensitively, so when names differ only in case, one is kept and the
    rest are dropped and reported. ``signup_field`` and the sign-up column swap names.
    """
    lines = spark.read.text(path).filter(~is_blank("value"))
    renames = signup_rename_mapping(dataset, signup_field)
    dropped = []
    fields = []
    declared_schema = StructType(
        [
            StructField(renames.get(f.name, f.name), f.dataType)
            for f in DATASET_SCHEMAS[dataset]
        ]
    )
    nested_columns = [name for name in NESTED_COLUMNS if name in declared_schema.names]
    profile = _profile_lines(lines, declared_schema, nested_columns)
    for field in declared_schema:
        if field.name in nested_columns:
            field = StructField(
                field.name, _extend_schema(field.dataType, profile[field.name], dropped)
            )
        fields.append(field)
    schema = _extend_schema(StructType(fields), profile[_TOP], dropped)

    added = schema.names[len(declared_schema) :]
    for column in nested_columns:
        added += schema[column].dataType.names[len(declared_schema[column].dataType) :]
    if added or dropped:
        logger.warning(
            "%s has undeclared fields; kept: %s; not kept: %s", dataset, added, dropped
        )
    findings = {
        "malformed_lines": profile[_BROKEN].get(_BROKEN, 0),
        "undeclared_fields": len(added),
        "unkept_fields": len(dropped),
    }
    # Spark's built-in JSON reader is faster, but would turn malformed lines into records.
    is_well_formed = not findings["malformed_lines"]
    records = (
        read_json(spark, path, schema)
        if is_well_formed
        else _parse_records(lines, schema)
    )
    records = records.toDF(*(renames.get(name, name) for name in schema.names))
    return RawDataset(records, lines.filter(~_is_record()), findings)


def signup_rename_mapping(dataset: str, signup_field: str) -> dict[str, str]:
    """Return the bidirectional mapping between a dataset's source field names and column names."""
    return (
        {signup_field: SIGNUP_COLUMN, SIGNUP_COLUMN: signup_field}
        if dataset == "user"
        else {}
    )


@dataclass(frozen=True)
class RawFiles:
    """Input paths of the five raw JSON Lines datasets; each is a file, a folder or a glob.

    ``signup_field`` is the name of the sign-up date field in the user files.
    """

    business: str
    checkin: str
    review: str
    user: str
    tip: str
    signup_field: str = SIGNUP_COLUMN

    def read(self, spark: SparkSession, dataset: str) -> RawDataset:
        return read_dataset(spark, dataset, getattr(self, dataset), self.signup_field)

    def stamp(self, spark: SparkSession, *datasets: str) -> str:
        """Return a fingerprint of ``signup_field`` and the file paths, sizes and modification times.

        Only file metadata is read.
        """
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        checksum = F.sum(
            xxhash64("path", "length", "modificationTime").cast("decimal(38)")
        )
        checksums = (
            reader.load(getattr(self, name)).agg(checksum).first()[0]
            for name in datasets
        )
        return " ".join([self.signup_field, *map(str, checksums)])

    def user_ids(self, spark: SparkSession) -> DataFrame:
        """Return the ``user_id`` of every user record, skipping schema discovery."""
        return _parse_records(
            spark.read.text(self.user), StructType().add("user_id", StringType())
        )
