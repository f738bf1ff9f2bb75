"""The cleaning job: audit and clean the five raw datasets.

The output folder contains one subfolder per dataset, data quality results under ``audits``, and any
lines that are not JSON objects under ``broken_lines``. Undeclared fields are preserved. Checks
never drop rows or fail the job. A rerun skips completed outputs without rereading their input, so
an interrupted job is resumed by running it again. A completed audit of an incomplete dataset is
also reused, unless its input files have changed.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starsift.jobs.preview import log_preview
from starsift.operators.reshape import (
    prepend_literal_columns,
    create_literal_df,
    union_all,
)
from starsift.parallel import run_in_parallel
from starsift.plans.recipes import COMPATIBLE_RECIPES, RECIPES
from starsift.quality import audits
from starsift.sources import files
from starsift.sources.json_lines import store_json, write_json
from starsift.sources.outputs import OutputFolder
from starsift.sources.raw_files import (
    RawDataset,
    RawFiles,
    read_dataset,
    signup_rename_mapping,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedDataset:
    """A dataset read from the output folder. ``written`` is False if an earlier run produced it."""

    rows: DataFrame
    audit: dict[str, int]
    written: bool


def run_clean_job(
    spark: SparkSession,
    inputs: RawFiles,
    output: OutputFolder,
    compatible: bool = False,
) -> dict[str, CleanedDataset]:
    """Audit, clean and write all five datasets, logging each audit and a few cleaned rows.

    ``compatible`` writes the outputs that legacy consumers expect; see ``COMPATIBLE_RECIPES``.
    Raises ``ModeMismatchError`` immediately if the run would mix output modes in the folder. If any
    dataset cannot be written, raises ``StepsFailed`` after the others finish.
    """
    recipes = COMPATIBLE_RECIPES if compatible else RECIPES
    output = replace(output, mode="compatible" if compatible else "default")
    output.require_one_mode(spark, recipes)
    checks = {
        "business": audits.audit_businesses,
        "checkin": audits.audit_checkins,
        "review": audits.audit_reviews,
        "user": audits.audit_users,
        "tip": lambda counted_rows: audits.audit_tips(
            counted_rows, inputs.user_ids(spark)
        ),
    }

    def write_audit(dataset: str, raw: RawDataset) -> None:
        audit_inputs = [dataset, "user"] if dataset == "tip" else [dataset]
        folder = replace(output, source=inputs.stamp(spark, *audit_inputs))
        name = f"audits/{dataset}"
        if folder.is_current(spark, name):
            logger.info(
                "audit of %s: %s", dataset, dict(folder.read(spark, name).collect())
            )
            return
        counted_rows = audits.count_row_copies(dataset, raw.records)
        results = audits.row_counts(counted_rows).union(checks[dataset](counted_rows))
        audit = dict(results.collect()) | raw.findings
        logger.info("audit of %s: %s", dataset, audit)
        audit_df = create_literal_df(spark, audit.items(), results.columns)
        folder.write(name, audit_df)

    def write_rows(dataset: str, raw: RawDataset) -> None:
        malformed_name = f"broken_lines/{dataset}"
        if raw.findings["malformed_lines"] or files.exists(
            spark, output.path(malformed_name)
        ):
            output.write(malformed_name, raw.broken_lines.toDF("line"))
        cleaned = recipes[dataset](raw.records)
        renames = signup_rename_mapping(dataset, inputs.signup_field)
        output.write(
            dataset,
            cleaned.toDF(*(renames.get(name, name) for name in cleaned.columns)),
        )

    def audit_and_clean(dataset: str) -> CleanedDataset:
        needs_write = output.needs(spark, dataset)
        audit_name = f"audits/{dataset}"
        if needs_write or output.needs(spark, audit_name):
            raw = inputs.read(spark, dataset)
            # Run the steps independently so the audit is saved even if the data write fails.
            steps = {audit_name: write_audit} | (
                {dataset: write_rows} if needs_write else {}
            )
            run_in_parallel(spark, steps, lambda name: steps[name](dataset, raw))
        logger.info("%s %s", dataset, "written" if needs_write else "kept")
        log_preview(spark, output, dataset)
        audit = dict(output.read(spark, audit_name).collect())
        return CleanedDataset(output.read(spark, dataset), audit, needs_write)

    return run_in_parallel(spark, recipes, audit_and_clean)


def clean_dataset(
    spark: SparkSession, dataset: str, source: str, target: str
) -> DataFrame:
    """Clean one JSON Lines dataset into a new folder without auditing; return the written rows.

    Undeclared fields are preserved, and malformed lines go to ``_broken_lines`` inside the folder.
    """
    raw = read_dataset(spark, dataset, source)
    cleaned = store_json(RECIPES[dataset](raw.records), target)
    if malformed_count := raw.findings["malformed_lines"]:
        logger.warning("%s has %d broken lines", dataset, malformed_count)
        write_json(raw.broken_lines.toDF("line"), files.join(target, "_broken_lines"))
    return cleaned


def describe_outputs(cleaned: Mapping[str, CleanedDataset]) -> DataFrame:
    """Return each dataset's read, distinct and written row counts, and distinct output id counts.

    Output counts come from the written files, so they can be reconciled against the audit.
    """

    def describe(dataset: str, result: CleanedDataset) -> DataFrame:
        id_columns = [
            name for name in ("business_id", "user_id") if name in result.rows.columns
        ]
        counts = result.rows.agg(
            lit(result.audit["rows_read"]).cast("long").alias("rows_read"),
            lit(result.audit["rows_distinct"]).cast("long").alias("rows_distinct"),
            count("*").alias("rows_written"),
            *(count_distinct(name).alias(f"{name}s") for name in id_columns),
        )
        return prepend_literal_columns(counts, dataset=dataset, written=result.written)

    return union_all(describe(dataset, result) for dataset, result in cleaned.items())
