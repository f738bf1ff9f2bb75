"""The cleaning job for delivered files with an unknown schema.

Whereas ``jobs.clean`` enforces the declared types, this job infers the schema from the files, so a
count that is sometimes quoted produces a string column rather than nulls. The output folder
contains one subfolder per dataset, the unmodified lines that are not JSON objects under
``broken_lines``, and the names of dropped fields under ``dropped_fields``. A rerun skips completed
datasets.
"""

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_arrays,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starsift.functions.json_text import is_blank, is_json_object, parse_fields_verbatim
from starsift.operators.dedupe import digest
from starsift.operators.reshape import prepend_literal_columns, quoted, union_all
from starsift.parallel import run_in_parallel
from starsift.plans.recipes import RECIPES
from starsift.schemas import (
    BUSINESS_SCHEMA,
    DATASET_SCHEMAS,
    ID_COLUMNS,
    MISSING_TEXT,
    NESTED_COLUMNS,
)
from starsift.sources import files
from starsift.sources.inference import PLACEHOLDER_FIELD, infer_types
from starsift.sources.outputs import OutputFolder
from starsift.sources.raw_files import RawFiles

logger = logging.getLogger(__name__)

# Fields that cleaning treats as strings, regardless of their inferred type.
_TEXT_FIELDS = (*ID_COLUMNS, "date", "city", "state", "categories")
_NON_OBJECT_SECTIONS_COLUMN = "_stray_sections"


class CleanedDelivery(NamedTuple):
    """One dataset's results, read from the output folder."""

    rows: DataFrame
    broken_lines: DataFrame
    dropped_fields: DataFrame


def _infer_schema(lines: DataFrame, dataset: str) -> tuple[StructType, list[str]]:
    """Return the inferred schema and the names of the fields that cleaning will drop."""
    declared = DATASET_SCHEMAS[dataset].names
    is_business = dataset == "business"
    types = infer_types(lines, "value", NESTED_COLUMNS if is_business else ())
    # Spark cannot keep names that differ only in case. Prefer the declared name, then the first.
    canonical_names = {name.lower(): name for name in (*reversed(types), *declared)}
    fields = [
        StructField(
            name, StringType() if name in declared and name in _TEXT_FIELDS else dtype
        )
        for name, dtype in types.items()
        if canonical_names[name.lower()] == name
    ]
    schema = StructType(fields or [StructField(PLACEHOLDER_FIELD, StringType())])
    output_fields = declared if is_business else schema.names
    return schema, [name for name in types if name not in output_fields]


def _clean_businesses(records: DataFrame, schema: StructType) -> DataFrame:
    """Clean businesses, using undeclared fields and non-object sections only for deduplication."""
    nested_columns = [name for name in NESTED_COLUMNS if name in schema.names]
    non_objects = [
        when(isnull(name), col(_NON_OBJECT_SECTIONS_COLUMN)[name])
        for name in nested_columns
    ]
    deduplicated = (
        records.withColumn(_NON_OBJECT_SECTIONS_COLUMN, array(*non_objects))
        .distinct()
        .select(*BUSINESS_SCHEMA.names)
    )
    empty_columns = [
        name
        for name in NESTED_COLUMNS
        if name not in nested_columns
        or schema[name].dataType.names == [PLACEHOLDER_FIELD]
    ]
    coordinates = {
        name: col(name).cast("string").try_cast("double")
        for name in ("latitude", "longitude")
    }
    return RECIPES["business"].tidy(
        deduplicated.drop(*empty_columns).withColumns(coordinates)
    )


def _clean(lines: DataFrame, dataset: str, schema: StructType) -> DataFrame:
    missing_fields = [
        field for field in DATASET_SCHEMAS[dataset] if field.name not in schema.names
    ]
    columns = [inline(array(parse_fields_verbatim("value", schema)))]
    columns += [
        lit(None).cast(field.dataType).alias(field.name) for field in missing_fields
    ]
    valid_lines = lines.filter(is_json_object("value"))
    if dataset == "business":
        string_schema = StructType(
            [StructField(name, StringType()) for name in NESTED_COLUMNS]
        )
        records = valid_lines.select(
            *columns,
            parse_fields_verbatim("value", string_schema).alias(
                _NON_OBJECT_SECTIONS_COLUMN
            ),
        )
        cleaned = _clean_businesses(records, schema)
    else:
        cleaned = RECIPES[dataset](valid_lines.select(*columns))
    result = cleaned.drop(PLACEHOLDER_FIELD, *(field.name for field in missing_fields))
    return (
        result
        if result.columns
        else result.withColumn(PLACEHOLDER_FIELD, lit(None).cast("string"))
    )


def clean_delivery(
    spark: SparkSession, inputs: RawFiles, output: OutputFolder
) -> dict[str, CleanedDelivery]:
    """Infer the schemas of all five datasets, then clean and write them.

    Records are deduplicated on all fields, treating a missing field as null. Business attributes
    and hours are flattened into columns, and undeclared top-level business fields are dropped.
    Non-numeric coordinates become null. If any output cannot be written, raises ``StepsFailed``
    after the others finish.
    """
    output = replace(output, mode="inferred")
    output.require_one_mode(spark, RECIPES)

    def clean(dataset: str) -> CleanedDelivery:
        malformed_name = f"broken_lines/{dataset}"
        dropped_name = f"dropped_fields/{dataset}"
        if pending := [
            name
            for name in (dataset, malformed_name, dropped_name)
            if output.needs(spark, name)
        ]:
            lines = spark.read.text(getattr(inputs, dataset)).filter(~is_blank("value"))
            schema, dropped_fields = _infer_schema(lines, dataset)
            if dropped_fields:
                logger.warning(
                    "%s has fields that are dropped: %s", dataset, dropped_fields
                )
            dropped_fields_df = spark.tvf.explode(
                lit(dropped_fields).cast("array<string>")
            ).toDF("field")
            malformed_lines = lines.filter(~is_json_object("value")).select("value")
            steps = {
                dataset: lambda: output.write(dataset, _clean(lines, dataset, schema)),
                malformed_name: lambda: output.write_lines(
                    malformed_name, malformed_lines
                ),
                dropped_name: lambda: output.write(dropped_name, dropped_fields_df),
            }
            run_in_parallel(spark, pending, lambda name: steps[name]())
        quarantined_lines = spark.read.text(output.path(malformed_name))
        return CleanedDelivery(
            output.read(spark, dataset),
            quarantined_lines,
            output.read(spark, dropped_name),
        )

    return run_in_parallel(spark, RECIPES, clean)


def describe_columns(cleaned: Mapping[str, CleanedDelivery]) -> DataFrame:
    """Count populated rows and distinct values per output column, excluding null and ``NA``."""

    def describe(dataset: str, result: CleanedDelivery) -> DataFrame:
        df = result.rows.drop(PLACEHOLDER_FIELD)
        names = lit(df.columns).cast("array<string>")
        value_hashes = []
        for name, dtype in df.dtypes:
            column = col(quoted(name))
            is_populated = (
                column != MISSING_TEXT if dtype == "string" else column.isNotNull()
            )
            value_hashes.append(when(is_populated, digest(df, [name])))
        hashes_by_column = map_from_arrays(
            names, array(*value_hashes).cast("array<binary>")
        )
        value_counts = (
            df.select(explode(hashes_by_column)).groupBy("key", "value").count()
        )
        # Add zero counts so the columns of an empty dataset still appear in the result.
        zero_counts = (
            df.sparkSession.tvf.explode(names).toDF("key").withColumn("count", lit(0))
        )
        by_column = union_all([value_counts, zero_counts]).groupBy(
            col("key").alias("column_name")
        )
        column_stats = by_column.agg(
            F.sum("count").alias("rows_written"),
            lit(result.broken_lines.count()).cast("long").alias("broken_lines"),
            expr("sum(if(value IS NULL, 0, count))").alias("filled_rows"),
            count("value").alias("distinct_values"),
        )
        return prepend_literal_columns(column_stats, dataset=dataset)

    return union_all(describe(dataset, result) for dataset, result in cleaned.items())
