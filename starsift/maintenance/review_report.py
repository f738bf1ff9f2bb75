"""Maintain the review report incrementally by adding and retracting review/check-in pairs.

Visits and the report are partitioned by month, and the review ledger is hash-bucketed by review ID.
An update therefore reads and rewrites only the affected partitions, however late it arrives.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from starsift.functions.dates import month_number
from starsift.maintenance.upserts import (
    VERSION_COLUMNS,
    with_null_version,
    open_upsert_table,
)
from starsift.operators.cleaning import to_days
from starsift.operators.merge import add_up
from starsift.operators.skew import lookup_join
from starsift.plans import reports
from starsift.plans.activity import deduplicate_posts, filter_and_normalize_ids
from starsift.plans.recipes import tidy_ids_and_texts
from starsift.session import cached
from starsift.sources import files
from starsift.sources.stored_table import StoredTable
from starsift.sources.tables import write_table_if_absent

REPORT_SCHEMA = (
    "BusinessName string, OverallStars double, CheckinDate date, Week int, Year int, "
    "ReviewStars double, CntCheckIn bigint"
)
REPORT_KEYS = ("BusinessName", "OverallStars", "CheckinDate", reports.REVIEW_STARS)
LEDGER_BUCKETS = 32

_LEDGER_COLUMNS = ("review_id", *reports.BUSINESS_DAY_KEYS, "stars")


class ReviewReport:
    """The stored review report and the visit and listing counts used to compute it.

    The counts are a snapshot of the check-ins and businesses, taken when the folder is first used.
    """

    def __init__(self, folder: str, checkins: DataFrame, businesses: DataFrame):
        visits = reports.visit_weights(checkins).withColumn(
            "month", month_number("date")
        )
        self._visits = write_table_if_absent(
            visits.hint("rebalance", "month"), folder, "visits", "month"
        )
        self._listings = write_table_if_absent(
            reports.listing_weights(businesses), folder, "listings"
        )
        self.table = StoredTable(
            checkins.sparkSession,
            files.join(folder, "report"),
            REPORT_SCHEMA,
            REPORT_KEYS,
            partial(add_up, count=reports.PAIR_COUNT),
            partition=month_number("CheckinDate"),
        )

    def add(self, review_weights: DataFrame) -> None:
        """Merge the weighted reviews' pair counts in one step. Negative weights retract pairs."""
        # Caching the reviews tells Spark whether they are small enough to broadcast, and lets us
        # prune the visit partitions to the affected months.
        with cached(review_weights) as reviews:
            months = reviews.select(month_number("date")).distinct().dropna().collect()
            visits = self._visits.filter(
                col("month").isin([month for (month,) in months])
            )
            self.table.merge(
                reports.counts_by_review_rating(reviews, visits, self._listings)
            )


def _compute_signed_weights(ledger_rows: DataFrame, sign: int) -> DataFrame:
    ratings = ledger_rows.select(
        *reports.BUSINESS_DAY_KEYS, col("stars").alias(reports.REVIEW_STARS)
    )
    weighted = reports.collapse_to_weights(tidy_ids_and_texts(to_days(ratings, "date")))
    return weighted.withColumn(reports.WEIGHT, sign * col(reports.WEIGHT))


def _compute_weight_deltas(ledger: StoredTable, step: int) -> DataFrame:
    """Return positive weights for a step's upserted reviews and negative ones for those replaced."""
    if step == 0:
        return _compute_signed_weights(ledger.read(0), +1)
    changes = ledger.changes(step)
    previous_snapshot = ledger.read(step - 1, ledger.touched(step))
    before = lookup_join(
        previous_snapshot, changes.select("review_id"), "review_id", "semi"
    )
    after = ledger.combine(before.unionByName(changes))
    return _compute_signed_weights(after, +1).union(_compute_signed_weights(before, -1))


def refresh_review_report(
    checkins: DataFrame,
    reviews: DataFrame,
    businesses: DataFrame,
    updates: DataFrame,
    folder: str,
) -> DataFrame:
    """Apply new, late-arriving and edited reviews to the report in ``folder`` and return it.

    The first call writes the initial report and a ledger of each review's contribution; later
    calls read only ``updates`` and the stored state. Updates are merged into the ledger first and
    then replayed into the report step by step, so the next call completes an interrupted run.
    """
    report = ReviewReport(folder, checkins, businesses)
    initial = with_null_version(deduplicate_posts(reviews, *_LEDGER_COLUMNS))
    ledger_folder = files.join(folder, "ledger")
    bucket = pmod(xxhash64("review_id"), LEDGER_BUCKETS)
    ledger = open_upsert_table(
        reviews.sparkSession, ledger_folder, initial.schema, "review_id", bucket
    )

    def apply_pending_steps() -> None:
        for step in range(report.table.last_step() + 1, ledger.last_step() + 1):
            report.add(_compute_weight_deltas(ledger, step))

    ledger.start_with(initial)
    apply_pending_steps()
    ledger.merge(
        filter_and_normalize_ids(updates, "review_id").select(
            *_LEDGER_COLUMNS, *VERSION_COLUMNS
        )
    )
    apply_pending_steps()
    return report.table.read()
