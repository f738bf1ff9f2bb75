"""Parse delivered JSON lines into typed rows, with line counts for reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from starsift.functions.json_text import (
    MISTYPED_FIELD,
    with_mistyped_field,
    is_blank,
    is_json_object,
    parse_typed_fields,
    parse_fields_verbatim,
)
from starsift.parallel import run_in_parallel
from starsift.schemas import DATASET_SCHEMAS, DATASET_TABLES
from starsift.session import cached
from starsift.sources.tables import store_table, table_path

LINE_OUTCOMES = ("blank", "loaded", "quarantined")


def read_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse the dataset's non-blank lines and add a status: ok, mistyped or malformed.

    A mistyped line keeps its valid fields; every field of a malformed line is null.
    """
    schema = DATASET_SCHEMAS[dataset]
    record = col("record")
    status = (
        when(record.isNull(), "malformed")
        .when(record[MISTYPED_FIELD].isNotNull(), "mistyped")
        .otherwise("ok")
    )
    parsed = parse_fields_verbatim("raw_line", with_mistyped_field(schema))
    return (
        lines.filter((col("dataset") == dataset) & ~is_blank("raw_line"))
        .withColumn("record", when(is_json_object("raw_line"), parsed))
        .select("line_id", status.alias("status"), "record.*")
        .drop(MISTYPED_FIELD)
    )


def load_delivery(lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the five typed tables plus ``quarantine`` and ``account``, and return them by name.

    The output folder has the table layout that all queries read. Missing or mistyped fields are
    null. ``quarantine`` holds the unmodified lines that are not JSON objects or do not belong to a
    known dataset. ``account`` holds each delivered file's line counts by outcome.
    """
    outcome, dataset = col("fate"), col("dataset")
    is_loadable = dataset.isin(*DATASET_SCHEMAS) & is_json_object("raw_line")
    outcome_expr = when(is_blank("raw_line"), "blank").when(is_loadable, "loaded")
    with cached(
        lines.withColumn("fate", outcome_expr.otherwise("quarantined"))
    ) as classified:
        outputs = {
            DATASET_TABLES[name]: classified.filter(
                (dataset == name) & (outcome == "loaded")
            )
            .select(parse_typed_fields("raw_line", schema).alias("record"))
            .select("record.*")
            for name, schema in DATASET_SCHEMAS.items()
        }
        outputs["quarantine"] = classified.filter(outcome == "quarantined").drop("fate")
        outputs["account"] = classified.groupBy("dataset", "file_name").agg(
            count("*").alias("total_lines"),
            *(
                count_if(outcome == name).alias(f"{name}_lines")
                for name in LINE_OUTCOMES
            ),
        )

        def write_output(name: str) -> DataFrame:
            return store_table(outputs[name], table_path(folder, name))

        return run_in_parallel(lines.sparkSession, outputs, write_output)
