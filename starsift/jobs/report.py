"""The report job: build three sorted reports from the five raw datasets.

It reads the raw files, not the cleaning job's output. A rerun writes only the missing reports.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from starsift.jobs.preview import log_preview
from starsift.operators.reshape import prepend_literal_columns, union_all
from starsift.parallel import run_in_parallel
from starsift.plans import reports
from starsift.plans.prepared import register_views
from starsift.schemas import DATASET_SCHEMAS
from starsift.session import cached
from starsift.sources.outputs import OutputFolder
from starsift.sources.raw_files import RawFiles


def run_report_job(
    spark: SparkSession, inputs: RawFiles, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write the reports, log a preview of each, and return the stored reports by name.

    Afterwards the prepared datasets can be queried with ``spark.sql``; see ``register_views``.
    If any report cannot be written, raises ``StepsFailed`` after the others finish.
    """
    raw = run_in_parallel(
        spark, DATASET_SCHEMAS, lambda dataset: inputs.read(spark, dataset).records
    )
    register_views(raw)
    with (
        cached(
            reports.listing_weights(raw["business"], *reports.LISTING_DETAILS)
        ) as listings,
        cached(reports.visit_weights(raw["checkin"])) as visits,
        cached(reports.tip_matches(visits, raw["tip"], raw["user"])) as matches,
    ):
        report_dfs = {
            "checkin_tip_detail": reports.tip_detail(matches, listings),
            "checkins_by_user_rating": reports.sort_report(
                reports.counts_by_user_rating(matches, listings)
            ),
            "checkins_by_review_rating": reports.sort_report(
                reports.counts_by_review_rating(
                    reports.review_weights(raw["review"]), visits, listings
                )
            ),
        }

        def write_report(name: str) -> DataFrame:
            if output.needs(spark, name):
                output.write(name, report_dfs[name])
            log_preview(spark, output, name)
            return output.read(spark, name)

        return run_in_parallel(spark, report_dfs, write_report)


def describe_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count, total pair count and date range."""

    def describe(name: str, report: DataFrame) -> DataFrame:
        pair_count = (
            reports.PAIR_COUNT if reports.PAIR_COUNT in report.columns else lit(1)
        )
        _, date_column = reports.get_sort_columns(report)
        totals = report.agg(
            count("*").alias("rows_written"),
            coalesce(F.sum(pair_count), lit(0)).alias("pairs"),
            F.min(date_column).alias("first_day"),
            F.max(date_column).alias("last_day"),
        )
        return prepend_literal_columns(totals, report=name)

    return union_all(describe(name, report) for name, report in report_dfs.items())
